SELECT 'rows' AS check_name, CAST(count(*) AS BIGINT) AS rows FROM goodsdaily
UNION ALL SELECT 'null_goods_click', count(*) FILTER (WHERE goods_click IS NULL) FROM goodsdaily
UNION ALL SELECT 'null_cart_click', count(*) FILTER (WHERE cart_click IS NULL) FROM goodsdaily
UNION ALL SELECT 'null_favorites_click', count(*) FILTER (WHERE favorites_click IS NULL) FROM goodsdaily
UNION ALL SELECT 'null_sales_uv', count(*) FILTER (WHERE sales_uv IS NULL) FROM goodsdaily
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM goodsdaily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM goodsdaily))
UNION ALL SELECT 'repeated_goods_days', (SELECT count(*) FROM goodsdaily) - (SELECT count(*) FROM (SELECT DISTINCT goods_id, data_date FROM goodsdaily))
UNION ALL SELECT 'goods_with_restarts', (SELECT count(*) FROM (
    SELECT goods_id FROM goodsdaily
    GROUP BY goods_id HAVING count(DISTINCT strptime(data_date, '%Y%m%d')::DATE - onsale_days) > 1))
UNION ALL SELECT 'after_anchor', count(*) FILTER (WHERE strptime(data_date, '%Y%m%d')::DATE > DATE '2018-03-16') FROM goodsdaily
