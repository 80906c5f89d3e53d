-- uses: blocks
SELECT sku_id,
       CAST(coalesce(sum(CASE WHEN own_week = 0 THEN goods_num END), 0) AS BIGINT) AS sales_0,
       CAST(coalesce(sum(CASE WHEN own_week = 1 THEN goods_num END), 0) AS BIGINT) AS sales_1,
       CAST(coalesce(sum(CASE WHEN own_week = 2 THEN goods_num END), 0) AS BIGINT) AS sales_2,
       CAST(coalesce(sum(CASE WHEN own_week = 3 THEN goods_num END), 0) AS BIGINT) AS sales_3,
       CAST(coalesce(sum(CASE WHEN own_week = 4 THEN goods_num END), 0) AS BIGINT) AS sales_4,
       CAST(coalesce(sum(CASE WHEN own_week = 5 THEN goods_num END), 0) AS BIGINT) AS sales_5,
       CAST(coalesce(sum(CASE WHEN own_week = 6 THEN goods_num END), 0) AS BIGINT) AS sales_6,
       CAST(coalesce(sum(CASE WHEN own_week = 7 THEN goods_num END), 0) AS BIGINT) AS sales_7,
       CAST(coalesce(sum(CASE WHEN own_week = 8 THEN goods_num END), 0) AS BIGINT) AS sales_8,
       CAST(coalesce(sum(CASE WHEN own_week = 9 THEN goods_num END), 0) AS BIGINT) AS sales_9,
       CAST(coalesce(sum(CASE WHEN own_week = 10 THEN goods_num END), 0) AS BIGINT) AS sales_10,
       CAST(coalesce(sum(CASE WHEN own_week = 11 THEN goods_num END), 0) AS BIGINT) AS sales_11,
       CAST(coalesce(sum(CASE WHEN own_week = 12 THEN goods_num END), 0) AS BIGINT) AS sales_12,
       CAST(coalesce(sum(CASE WHEN own_week = 13 THEN goods_num END), 0) AS BIGINT) AS sales_13,
       CAST(coalesce(sum(CASE WHEN own_week = 14 THEN goods_num END), 0) AS BIGINT) AS sales_14
FROM staged_sales
GROUP BY sku_id
