WITH s AS (
    SELECT *, CAST(replace(goods_price, ',', '') AS DOUBLE) AS paid, CAST(replace(orginal_shop_price, ',', '') AS DOUBLE) AS listed,
           strptime(data_date, '%Y%m%d')::DATE AS day
    FROM goodsale
)
SELECT 'rows' AS check_name, CAST(count(*) AS BIGINT) AS rows FROM s
UNION ALL SELECT 'null_goods_num', count(*) FILTER (WHERE goods_num IS NULL) FROM s
UNION ALL SELECT 'zero_goods_num', count(*) FILTER (WHERE goods_num = 0) FROM s
UNION ALL SELECT 'null_goods_price', count(*) FILTER (WHERE goods_price IS NULL) FROM s
UNION ALL SELECT 'null_list_price', count(*) FILTER (WHERE orginal_shop_price IS NULL) FROM s
UNION ALL SELECT 'comma_price', count(*) FILTER (WHERE goods_price LIKE '%,%' OR orginal_shop_price LIKE '%,%') FROM s
UNION ALL SELECT 'paid_above_list', count(*) FILTER (WHERE paid > listed) FROM s
UNION ALL SELECT 'after_anchor', count(*) FILTER (WHERE day > DATE '2018-03-16') FROM s
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM goodsale) - (SELECT count(*) FROM (SELECT DISTINCT * FROM goodsale))
UNION ALL SELECT 'sku_not_in_relation', count(*) FILTER (WHERE sku_id NOT IN (SELECT sku_id FROM goods_sku_relation)) FROM s
