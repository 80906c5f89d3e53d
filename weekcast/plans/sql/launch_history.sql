WITH daily AS (
    SELECT goods_id, strptime(data_date, '%Y%m%d')::DATE AS d, goods_click, onsale_days FROM goodsdaily
),
sales AS (
    SELECT r.goods_id, strptime(s.data_date, '%Y%m%d')::DATE AS d, s.goods_num
    FROM goodsale s JOIN goods_sku_relation r ON r.sku_id = s.sku_id
),
bounds AS (
    SELECT min(strptime(data_date, '%Y%m%d')::DATE) AS lo, max(strptime(data_date, '%Y%m%d')::DATE) AS hi FROM goodsale
),
launches AS (
    SELECT goods_id, CAST(d - CAST(onsale_days AS INTEGER) AS DATE) AS launch_date, max(d) AS last_day FROM daily GROUP BY 1, 2
),
starts AS (
    SELECT *, row_number() OVER w AS launch_no,
           least(launch_date + 27, coalesce(lead(launch_date) OVER w - 1, launch_date + 27)) AS stop
    FROM launches WINDOW w AS (PARTITION BY goods_id ORDER BY launch_date)
)
SELECT l.goods_id, CAST(l.launch_no AS INTEGER) AS launch_no, l.launch_date, l.last_day,
       CASE WHEN l.launch_date >= b.lo AND l.stop <= b.hi THEN CAST(coalesce((SELECT sum(x.goods_click) FROM daily x
            WHERE x.goods_id = l.goods_id AND x.d BETWEEN l.launch_date AND l.stop), 0) AS BIGINT) END AS start_clicks,
       CASE WHEN l.launch_date >= b.lo AND l.stop <= b.hi THEN CAST(coalesce((SELECT sum(x.goods_num) FROM sales x
            WHERE x.goods_id = l.goods_id AND x.d BETWEEN l.launch_date AND l.stop), 0) AS BIGINT) END AS start_units
FROM starts l CROSS JOIN bounds b
