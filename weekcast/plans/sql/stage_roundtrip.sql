SELECT strptime(data_date, '%Y%m%d')::DATE AS data_date, goods_id, sku_id, goods_num, goods_price, orginal_shop_price,
       CAST(floor(date_diff('day', strptime(data_date, '%Y%m%d')::DATE, DATE '2018-03-16') / 7.0) AS INTEGER) AS own_week
FROM goodsale
