-- uses: blocks
WITH weeks AS (
    SELECT sku_id, own_week, coalesce(sum(goods_num), 0) AS units,
           sum(goods_num * CAST(replace(goods_price, ',', '') AS DOUBLE)) / nullif(sum(CASE WHEN goods_price IS NOT NULL THEN goods_num END), 0) AS price
    FROM staged_sales GROUP BY 1, 2
),
shop AS (
    SELECT own_week, sum(units) AS all_units FROM weeks GROUP BY 1
),
points AS (
    SELECT r.goods_id, w.sku_id, ln(w.price) AS x, ln(CAST(w.units AS DOUBLE) / CAST(s.all_units AS DOUBLE)) AS y
    FROM weeks w JOIN shop s ON s.own_week = w.own_week JOIN goods_sku_relation r ON r.sku_id = w.sku_id
    WHERE w.units > 0 AND s.all_units > 0 AND w.price > 0
),
centred AS (
    SELECT goods_id, x - avg(x) OVER (PARTITION BY sku_id) AS dx, y - avg(y) OVER (PARTITION BY sku_id) AS dy FROM points
),
goods AS (
    SELECT goods_id, count(*) AS points, sum(dx * dx) AS sxx, sum(dx * dy) AS sxy FROM centred GROUP BY 1
),
whole AS (
    SELECT sum(sxy) / nullif(sum(sxx), 0) AS shop_response FROM goods
)
SELECT goods_id, points, CASE WHEN sxx >= 1e-9 THEN sxy / sxx END AS own_response, shop_response,
       (sxy + shop_response) / (sxx + 1) AS response
FROM goods CROSS JOIN whole
