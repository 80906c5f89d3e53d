SELECT r.goods_id, CAST(count(*) AS BIGINT) AS spine_skus
FROM goods_sku_relation r WHERE r.sku_id IN (SELECT sku_id FROM target_skus)
GROUP BY r.goods_id
