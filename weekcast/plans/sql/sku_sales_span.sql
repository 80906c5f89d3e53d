-- uses: blocks
SELECT sku_id, min(data_date) AS first_sale, max(data_date) AS last_sale,
       CAST(count(DISTINCT own_week) AS INTEGER) AS active_weeks,
       CAST(coalesce(sum(goods_num), 0) AS BIGINT) AS total_units, CAST(count(*) AS BIGINT) AS records
FROM staged_sales GROUP BY sku_id
