-- uses: blocks
-- week by week from the first selling week: chance towards 1 or 0, size towards the units sold
WITH RECURSIVE sold AS (
    SELECT sku_id, own_week, CAST(units AS DOUBLE) AS units FROM sales_weeks WHERE own_week >= 0 AND units > 0
),
facts AS (
    SELECT sku_id, max(own_week) + 1 AS weeks, count(*) AS selling_weeks, round(var_pop(units) / pow(avg(units), 2), 6) AS cv2,
           arg_max(units, own_week) AS first_units
    FROM sold GROUP BY sku_id
),
steps AS (
    SELECT sku_id, weeks - 1 AS own_week, first_units AS size, CAST(1.0 AS DOUBLE) AS chance FROM facts
    UNION ALL
    SELECT p.sku_id, p.own_week - 1,
           CASE WHEN s.units IS NULL THEN p.size ELSE p.size + 0.1 * (s.units - p.size) END,
           CASE WHEN s.units IS NULL THEN p.chance * 0.9 ELSE p.chance + 0.1 * (1 - p.chance) END
    FROM steps p LEFT JOIN sold s ON s.sku_id = p.sku_id AND s.own_week = p.own_week - 1
    WHERE p.own_week > 0
)
SELECT f.sku_id, CAST(f.weeks AS INTEGER) AS weeks, CAST(f.selling_weeks AS INTEGER) AS selling_weeks,
       CAST(f.weeks AS DOUBLE) / f.selling_weeks AS gap, f.cv2,
       CASE WHEN CAST(f.weeks AS DOUBLE) / f.selling_weeks < 1.32 THEN CASE WHEN f.cv2 < 0.49 THEN 'smooth' ELSE 'erratic' END
            WHEN f.cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern,
       s.size AS sale_size, s.chance AS sale_chance, s.size * s.chance AS weekly_units
FROM facts f JOIN steps s ON s.sku_id = f.sku_id AND s.own_week = 0
