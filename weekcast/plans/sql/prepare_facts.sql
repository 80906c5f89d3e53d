-- uses: blocks
WITH spine_goods_only AS (
    SELECT DISTINCT goods_id FROM goods_sku_relation WHERE sku_id IN (SELECT sku_id FROM target_skus)
)
SELECT 'sales' AS staged_table, own_week, CAST(count(*) AS BIGINT) AS record_count,
       CAST(coalesce(sum(goods_num), 0) AS BIGINT) AS measure_total
FROM staged_sales GROUP BY own_week
UNION ALL
SELECT 'daily', CAST(floor(date_diff('day', strptime(data_date, '%Y%m%d')::DATE, DATE '2018-03-16') / 7.0) AS INTEGER),
       CAST(count(*) AS BIGINT), CAST(coalesce(sum(goods_click), 0) AS BIGINT)
FROM goodsdaily WHERE goods_id IN (SELECT goods_id FROM spine_goods_only) GROUP BY 2
