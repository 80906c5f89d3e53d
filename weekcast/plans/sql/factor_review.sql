WITH seasons AS (
  SELECT r.sku_id, i.goods_season FROM goods_sku_relation r JOIN goodsinfo i ON r.goods_id = i.goods_id
), sold AS (
  SELECT c.goods_season, s.goods_num,
         CAST(floor(date_diff('day', strptime(s.data_date, '%Y%m%d')::DATE, DATE '2018-03-16') / 7.0) AS INTEGER) AS w
  FROM goodsale s JOIN seasons c ON c.sku_id = s.sku_id
), weeks AS (
  SELECT f.code, f.factor, (SELECT coalesce(sum(goods_num), 0) FROM sold WHERE w = 46 - f.code) AS units
  FROM (VALUES (1, 1.0), (2, 1.3), (3, 1.7), (4, 2.23125), (5, 0.74375)) f(code, factor)
), by_season AS (
  SELECT i.goods_season,
         coalesce(sum(goods_num) FILTER (WHERE w BETWEEN 41 AND 45), 0) AS units,
         coalesce(sum(goods_num) FILTER (WHERE w BETWEEN 52 AND 59), 0) AS base
  FROM (SELECT DISTINCT goods_season FROM goodsinfo) i
  LEFT JOIN sold s ON s.goods_season IS NOT DISTINCT FROM i.goods_season
  GROUP BY 1
)
SELECT 'week' AS factor_kind, code, CAST(factor AS DOUBLE) AS applied_factor,
       CAST(units AS DOUBLE) / nullif((SELECT units FROM weeks WHERE code = 1), 0) AS observed_factor,
       CAST(units AS BIGINT) AS units
FROM weeks
UNION ALL
SELECT 'season', goods_season,
       CASE WHEN goods_season = 4 THEN 0.5 WHEN goods_season IN (1, 2, 3) THEN 0.9 ELSE 1.0 END,
       (CAST(units AS DOUBLE) / nullif(base, 0))
         / nullif((SELECT CAST(sum(units) AS DOUBLE) / nullif(sum(base), 0) FROM by_season), 0),
       CAST(units AS BIGINT)
FROM by_season
