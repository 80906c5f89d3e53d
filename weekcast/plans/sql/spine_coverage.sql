-- uses: blocks
SELECT t.sku_id,
       t.sku_id IN (SELECT sku_id FROM goods_sku_relation) AS in_relation,
       t.sku_id IN (SELECT sku_id FROM catalog) AS in_catalog,
       t.sku_id IN (SELECT sku_id FROM staged_sales) AS has_sales,
       t.sku_id IN (SELECT sku_id FROM staged_sales WHERE own_week BETWEEN 0 AND 14) AS has_recent_sales,
       t.sku_id IN (SELECT sku_id FROM staged_sales WHERE own_week = 0) AS sold_week_0,
       t.sku_id IN (SELECT r.sku_id FROM goods_sku_relation r JOIN has_traffic h ON h.goods_id = r.goods_id) AS has_traffic
FROM target_skus t
