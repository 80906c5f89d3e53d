-- uses: blocks
-- every new SKU is compared with every SKU that started in the span
WITH firsts AS (
    SELECT sku_id, min(data_date) AS day0 FROM staged_sales GROUP BY 1
),
started AS (
    SELECT f.sku_id,
           coalesce(sum(goods_num) FILTER (s.data_date - day0 BETWEEN 0 AND 6), 0) AS u1,
           coalesce(sum(goods_num) FILTER (s.data_date - day0 BETWEEN 7 AND 13), 0) AS u2,
           coalesce(sum(goods_num) FILTER (s.data_date - day0 BETWEEN 14 AND 20), 0) AS u3,
           coalesce(sum(goods_num) FILTER (s.data_date - day0 BETWEEN 21 AND 27), 0) AS u4,
           coalesce(sum(goods_num) FILTER (s.data_date - day0 BETWEEN 28 AND 34), 0) AS u5
    FROM firsts f JOIN staged_sales s ON s.sku_id = f.sku_id
    WHERE day0 BETWEEN DATE '2017-03-01' AND DATE '2018-02-10'
    GROUP BY 1
),
new AS (
    SELECT t.sku_id AS new_id, c.* FROM target_skus t LEFT JOIN catalog c ON c.sku_id = t.sku_id
    WHERE t.sku_id NOT IN (SELECT sku_id FROM firsts)
),
known AS (
    SELECT s.*, c.* EXCLUDE (sku_id) FROM started s LEFT JOIN catalog c ON c.sku_id = s.sku_id
),
pairs AS (
    SELECT n.new_id, k.u1, k.u2, k.u3, k.u4, k.u5,
           CASE WHEN n.cat_level1_id IS DISTINCT FROM k.cat_level1_id THEN 0
                WHEN n.cat_level2_id IS DISTINCT FROM k.cat_level2_id THEN 1
                WHEN n.cat_level3_id IS DISTINCT FROM k.cat_level3_id THEN 2
                WHEN n.cat_level4_id IS DISTINCT FROM k.cat_level4_id THEN 3
                WHEN n.cat_level5_id IS DISTINCT FROM k.cat_level5_id THEN 4 ELSE 5 END
           + coalesce(CAST(n.goods_id = k.goods_id AS INTEGER), 0) + coalesce(CAST(n.brand_id = k.brand_id AS INTEGER), 0)
           + coalesce(CAST(n.goods_season = k.goods_season AS INTEGER), 0) AS likeness
    FROM new n CROSS JOIN known k
),
least AS (
    SELECT n.new_id, coalesce(max(l.x) FILTER ((SELECT count(*) FROM pairs p WHERE p.new_id = n.new_id AND p.likeness >= l.x) >= 20), 0) AS min_likeness
    FROM new n CROSS JOIN range(0, 9) l(x) GROUP BY 1
)
SELECT l.new_id AS sku_id, CAST(l.min_likeness AS INTEGER) AS min_likeness, count(p.new_id) AS lookalikes,
       avg(u1) AS week1, avg(u2) AS week2, avg(u3) AS week3, avg(u4) AS week4, avg(u5) AS week5
FROM least l LEFT JOIN pairs p ON p.new_id = l.new_id AND p.likeness >= l.min_likeness
GROUP BY 1, 2
