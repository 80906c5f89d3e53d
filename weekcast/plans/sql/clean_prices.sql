SELECT data_date, goods_id, sku_id, goods_num,
       CAST(replace(goods_price, ',', '') AS DOUBLE) AS goods_price,
       CAST(replace(orginal_shop_price, ',', '') AS DOUBLE) AS orginal_shop_price
FROM goodsale
