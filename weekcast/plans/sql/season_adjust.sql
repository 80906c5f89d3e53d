SELECT t.sku_id, c.goods_season,
       CASE WHEN c.goods_season = 4 THEN 0.5 WHEN c.goods_season IN (1, 2, 3) THEN 0.9 ELSE 1.0 END AS season_factor
FROM target_skus t
LEFT JOIN (SELECT r.sku_id, i.goods_season FROM goods_sku_relation r JOIN goodsinfo i ON r.goods_id = i.goods_id) c
  ON c.sku_id = t.sku_id
