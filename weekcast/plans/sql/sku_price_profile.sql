SELECT sku_id,
       avg(CAST(replace(orginal_shop_price, ',', '') AS DOUBLE)) AS orginal_shop_price,
       avg(CAST(replace(goods_price, ',', '') AS DOUBLE)) AS goods_price,
       avg(CAST(replace(orginal_shop_price, ',', '') AS DOUBLE)) - avg(CAST(replace(goods_price, ',', '') AS DOUBLE)) AS discount
FROM goodsale GROUP BY sku_id
