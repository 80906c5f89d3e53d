-- uses: blocks
SELECT c.brand_id, s.own_week, CAST(coalesce(sum(s.goods_num), 0) AS BIGINT) AS units,
       CAST(count(DISTINCT s.sku_id) AS BIGINT) AS sku_count
FROM staged_sales s JOIN catalog c ON c.sku_id = s.sku_id
GROUP BY 1, 2
