SELECT goods_id,
       CAST(floor(date_diff('day', strptime(data_date, '%Y%m%d')::DATE, DATE '2018-03-16') / 7.0) AS INTEGER) AS own_week,
       CAST(coalesce(sum(goods_click), 0) AS BIGINT) AS goods_click,
       CAST(coalesce(sum(cart_click), 0) AS BIGINT) AS cart_click,
       CAST(coalesce(sum(favorites_click), 0) AS BIGINT) AS favorites_click,
       CAST(coalesce(sum(sales_uv), 0) AS BIGINT) AS sales_uv
FROM goodsdaily
GROUP BY 1, 2
