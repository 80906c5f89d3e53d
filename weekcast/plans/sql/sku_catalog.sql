SELECT r.sku_id, r.goods_id, i.cat_level1_id, i.cat_level2_id, i.cat_level3_id, i.cat_level4_id, i.cat_level5_id,
       i.brand_id, i.goods_season
FROM goods_sku_relation r JOIN goodsinfo i ON r.goods_id = i.goods_id
