staged_sales AS (
    SELECT sku_id, goods_num, goods_price, orginal_shop_price,
           strptime(data_date, '%Y%m%d')::DATE AS data_date,
           CAST(floor(date_diff('day', strptime(data_date, '%Y%m%d')::DATE, DATE '2018-03-16') / 7.0) AS INTEGER) AS own_week
    FROM goodsale
),
catalog AS (
    SELECT r.sku_id, r.goods_id, i.cat_level1_id, i.cat_level2_id, i.cat_level3_id, i.cat_level4_id,
           i.cat_level5_id, i.brand_id, i.goods_season
    FROM goods_sku_relation r JOIN goodsinfo i ON r.goods_id = i.goods_id
),
sales_weeks AS (
    SELECT sku_id, own_week, sum(goods_num) AS units FROM staged_sales GROUP BY 1, 2
),
ever_sold AS (
    SELECT DISTINCT sku_id FROM staged_sales
),
spine_weeks AS (
    -- one row per spine SKU and week 0..14; NULL units for a SKU that never sold
    SELECT t.sku_id, w.k,
           CASE WHEN e.sku_id IS NOT NULL THEN CAST(coalesce(s.units, 0) AS DOUBLE) END AS sales
    FROM target_skus t
    CROSS JOIN range(0, 15) w(k)
    LEFT JOIN ever_sold e ON e.sku_id = t.sku_id
    LEFT JOIN sales_weeks s ON s.sku_id = t.sku_id AND s.own_week = w.k
),
traffic_weeks AS (
    SELECT goods_id,
           CAST(floor(date_diff('day', strptime(data_date, '%Y%m%d')::DATE, DATE '2018-03-16') / 7.0) AS INTEGER) AS own_week,
           sum(goods_click) AS goods_click, sum(cart_click) AS cart_click,
           sum(favorites_click) AS favorites_click, sum(sales_uv) AS sales_uv
    FROM goodsdaily GROUP BY 1, 2
),
spine_goods AS (
    SELECT t.sku_id, c.goods_id, c.brand_id, c.cat_level1_id,
           concat_ws('_', coalesce(CAST(c.cat_level1_id AS VARCHAR), 'nan'), coalesce(CAST(c.cat_level2_id AS VARCHAR), 'nan'),
                     coalesce(CAST(c.cat_level3_id AS VARCHAR), 'nan'), coalesce(CAST(c.cat_level4_id AS VARCHAR), 'nan'),
                     coalesce(CAST(c.cat_level5_id AS VARCHAR), 'nan')) AS category_path
    FROM target_skus t LEFT JOIN catalog c ON c.sku_id = t.sku_id
),
has_traffic AS (
    SELECT DISTINCT goods_id FROM goodsdaily
),
frame_lags AS (
    -- one row per frame, spine SKU and lag 0..7, with reweighted sales and traffic of that week
    SELECT f.frame, sw.sku_id, sw.k - f.off AS lag,
           sw.sales * CASE sw.k WHEN 8 THEN 1.1 WHEN 9 THEN 1.2 WHEN 10 THEN 1.0 WHEN 11 THEN 0.6
                                WHEN 12 THEN 0.7 WHEN 13 THEN 0.8 WHEN 14 THEN 0.9 ELSE 1.0 END AS sales,
           CASE WHEN h.goods_id IS NOT NULL THEN coalesce(tw.goods_click, 0) END AS goods_click,
           CASE WHEN h.goods_id IS NOT NULL THEN coalesce(tw.cart_click, 0) END AS cart_click,
           CASE WHEN h.goods_id IS NOT NULL THEN coalesce(tw.favorites_click, 0) END AS favorites_click,
           CASE WHEN h.goods_id IS NOT NULL THEN coalesce(tw.sales_uv, 0) END AS sales_uv
    FROM spine_weeks sw
    JOIN (VALUES ('train', 7), ('score', 0)) f(frame, off) ON sw.k BETWEEN f.off AND f.off + 7
    JOIN spine_goods g ON g.sku_id = sw.sku_id
    LEFT JOIN has_traffic h ON h.goods_id = g.goods_id
    LEFT JOIN traffic_weeks tw ON tw.goods_id = g.goods_id AND tw.own_week = sw.k
),
lag_wide AS (
    SELECT frame, sku_id,
           max(CASE WHEN lag = 0 THEN sales END) AS s0,
           max(CASE WHEN lag = 1 THEN sales END) AS s1,
           max(CASE WHEN lag = 2 THEN sales END) AS s2,
           max(CASE WHEN lag = 3 THEN sales END) AS s3,
           max(CASE WHEN lag = 4 THEN sales END) AS s4,
           max(CASE WHEN lag = 5 THEN sales END) AS s5,
           max(CASE WHEN lag = 6 THEN sales END) AS s6,
           max(CASE WHEN lag = 7 THEN sales END) AS s7,
           max(CASE WHEN lag = 0 THEN cart_click END) AS c0,
           max(CASE WHEN lag = 1 THEN cart_click END) AS c1,
           max(CASE WHEN lag = 2 THEN cart_click END) AS c2,
           max(CASE WHEN lag = 3 THEN cart_click END) AS c3,
           max(CASE WHEN lag = 4 THEN cart_click END) AS c4,
           max(CASE WHEN lag = 5 THEN cart_click END) AS c5,
           max(CASE WHEN lag = 6 THEN cart_click END) AS c6,
           max(CASE WHEN lag = 7 THEN cart_click END) AS c7,
           max(CASE WHEN lag = 0 THEN favorites_click END) AS f0,
           max(CASE WHEN lag = 1 THEN favorites_click END) AS f1,
           max(CASE WHEN lag = 2 THEN favorites_click END) AS f2,
           max(CASE WHEN lag = 3 THEN favorites_click END) AS f3,
           max(CASE WHEN lag = 4 THEN favorites_click END) AS f4,
           max(CASE WHEN lag = 5 THEN favorites_click END) AS f5,
           max(CASE WHEN lag = 6 THEN favorites_click END) AS f6,
           max(CASE WHEN lag = 7 THEN favorites_click END) AS f7,
           max(CASE WHEN lag = 0 THEN sales_uv END) AS u0,
           max(CASE WHEN lag = 1 THEN sales_uv END) AS u1,
           max(CASE WHEN lag = 2 THEN sales_uv END) AS u2,
           max(CASE WHEN lag = 3 THEN sales_uv END) AS u3,
           max(CASE WHEN lag = 4 THEN sales_uv END) AS u4,
           max(CASE WHEN lag = 5 THEN sales_uv END) AS u5,
           max(CASE WHEN lag = 6 THEN sales_uv END) AS u6,
           max(CASE WHEN lag = 7 THEN sales_uv END) AS u7,
           max(CASE WHEN lag = 0 THEN goods_click END) AS k0,
           max(CASE WHEN lag = 1 THEN goods_click END) AS k1,
           max(CASE WHEN lag = 2 THEN goods_click END) AS k2,
           max(CASE WHEN lag = 3 THEN goods_click END) AS k3,
           max(CASE WHEN lag = 4 THEN goods_click END) AS k4,
           max(CASE WHEN lag = 5 THEN goods_click END) AS k5,
           max(CASE WHEN lag = 6 THEN goods_click END) AS k6,
           max(CASE WHEN lag = 7 THEN goods_click END) AS k7
    FROM frame_lags GROUP BY 1, 2
),
windows AS (
    -- cumulative windows win = 1..8: lags 0..win-1 added from lag 0 upward; clicks of lag win-1 alone
    SELECT frame, sku_id, win,
           CASE win WHEN 1 THEN s0 WHEN 2 THEN s0 + s1 WHEN 3 THEN s0 + s1 + s2 WHEN 4 THEN s0 + s1 + s2 + s3 WHEN 5 THEN s0 + s1 + s2 + s3 + s4 WHEN 6 THEN s0 + s1 + s2 + s3 + s4 + s5 WHEN 7 THEN s0 + s1 + s2 + s3 + s4 + s5 + s6 WHEN 8 THEN s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 END AS sales_win,
           CASE win WHEN 1 THEN c0 WHEN 2 THEN c0 + c1 WHEN 3 THEN c0 + c1 + c2 WHEN 4 THEN c0 + c1 + c2 + c3 WHEN 5 THEN c0 + c1 + c2 + c3 + c4 WHEN 6 THEN c0 + c1 + c2 + c3 + c4 + c5 WHEN 7 THEN c0 + c1 + c2 + c3 + c4 + c5 + c6 WHEN 8 THEN c0 + c1 + c2 + c3 + c4 + c5 + c6 + c7 END AS cart_win,
           CASE win WHEN 1 THEN f0 WHEN 2 THEN f0 + f1 WHEN 3 THEN f0 + f1 + f2 WHEN 4 THEN f0 + f1 + f2 + f3 WHEN 5 THEN f0 + f1 + f2 + f3 + f4 WHEN 6 THEN f0 + f1 + f2 + f3 + f4 + f5 WHEN 7 THEN f0 + f1 + f2 + f3 + f4 + f5 + f6 WHEN 8 THEN f0 + f1 + f2 + f3 + f4 + f5 + f6 + f7 END AS favorites_win,
           CASE win WHEN 1 THEN u0 WHEN 2 THEN u0 + u1 WHEN 3 THEN u0 + u1 + u2 WHEN 4 THEN u0 + u1 + u2 + u3 WHEN 5 THEN u0 + u1 + u2 + u3 + u4 WHEN 6 THEN u0 + u1 + u2 + u3 + u4 + u5 WHEN 7 THEN u0 + u1 + u2 + u3 + u4 + u5 + u6 WHEN 8 THEN u0 + u1 + u2 + u3 + u4 + u5 + u6 + u7 END AS uv_win,
           CASE win WHEN 1 THEN k0 WHEN 2 THEN k1 WHEN 3 THEN k2 WHEN 4 THEN k3 WHEN 5 THEN k4 WHEN 6 THEN k5 WHEN 7 THEN k6 WHEN 8 THEN k7 END AS click_win
    FROM lag_wide CROSS JOIN range(1, 9) w(win)
),
peer_rows AS (
    SELECT w.*, g.goods_id, g.brand_id, g.cat_level1_id, g.category_path
    FROM windows w JOIN spine_goods g ON g.sku_id = w.sku_id
),
totals AS (
    SELECT frame, sku_id, win, sales_win, click_win, goods_id, brand_id, cat_level1_id, category_path,
           CASE WHEN goods_id IS NOT NULL THEN coalesce(sum(sales_win) OVER (PARTITION BY frame, win, goods_id), 0) END AS goods_sales_total,
           CASE WHEN cat_level1_id IS NOT NULL THEN coalesce(sum(sales_win) OVER (PARTITION BY frame, win, cat_level1_id), 0) END AS cat1_sales_total,
           coalesce(sum(sales_win) OVER (PARTITION BY frame, win, category_path), 0) AS path_sales_total,
           CASE WHEN brand_id IS NOT NULL THEN coalesce(sum(sales_win) OVER (PARTITION BY frame, win, brand_id), 0) END AS brand_sales_total,
           CASE WHEN goods_id IS NOT NULL THEN coalesce(sum(click_win) OVER (PARTITION BY frame, win, goods_id), 0) END AS goods_click_total,
           avg(sales_win) OVER (PARTITION BY frame, win, category_path) AS path_sales_mean
    FROM peer_rows
)
