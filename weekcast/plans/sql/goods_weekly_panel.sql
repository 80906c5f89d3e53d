-- uses: blocks
WITH
units AS (
    SELECT r.goods_id, s.own_week, CAST(coalesce(sum(s.goods_num), 0) AS BIGINT) AS units
    FROM staged_sales s JOIN goods_sku_relation r ON r.sku_id = s.sku_id
    GROUP BY 1, 2
), traffic AS (
    SELECT goods_id, own_week,
           CAST(coalesce(goods_click, 0) AS BIGINT) AS goods_click, CAST(coalesce(cart_click, 0) AS BIGINT) AS cart_click,
           CAST(coalesce(favorites_click, 0) AS BIGINT) AS favorites_click, CAST(coalesce(sales_uv, 0) AS BIGINT) AS sales_uv
    FROM traffic_weeks
)
SELECT coalesce(u.goods_id, t.goods_id) AS goods_id, coalesce(u.own_week, t.own_week) AS own_week, u.units,
       t.goods_click, t.cart_click, t.favorites_click, t.sales_uv,
       CAST(u.units AS DOUBLE) / nullif(CAST(t.goods_click AS DOUBLE), 0) AS units_per_click
FROM units u FULL OUTER JOIN traffic t ON u.goods_id = t.goods_id AND u.own_week = t.own_week
