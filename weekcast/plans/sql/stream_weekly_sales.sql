SELECT sku_id,
       CAST(floor(date_diff('day', strptime(data_date, '%Y%m%d')::DATE, DATE '2018-03-16') / 7.0) AS INTEGER) AS own_week,
       CAST(coalesce(sum(goods_num), 0) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS record_count
FROM goodsale
GROUP BY 1, 2
