WITH revenue AS (
    SELECT sku_id, round(coalesce(sum(CAST(goods_num AS DECIMAL(12,0)) * CAST(replace(goods_price, ',', '') AS DECIMAL(18,6))), 0), 2)::DECIMAL(28,2) AS revenue
    FROM goodsale
    WHERE date_diff('day', strptime(data_date, '%Y%m%d')::DATE, DATE '2018-03-16') BETWEEN 0 AND 52 * 7 - 1
    GROUP BY sku_id
),
ranked AS (
    SELECT sku_id, revenue, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
           coalesce(sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS above,
           sum(revenue) OVER () AS whole
    FROM revenue
)
SELECT sku_id, CAST(revenue AS DOUBLE) AS revenue, revenue_rank,
       round(CAST(above AS DOUBLE) / nullif(CAST(whole AS DOUBLE), 0), 9) AS share_above,
       CASE WHEN round(CAST(above AS DOUBLE) / nullif(CAST(whole AS DOUBLE), 0), 9) < 0.8 THEN 'A'
            WHEN round(CAST(above AS DOUBLE) / nullif(CAST(whole AS DOUBLE), 0), 9) < 0.95 THEN 'B' ELSE 'C' END AS class
FROM ranked
