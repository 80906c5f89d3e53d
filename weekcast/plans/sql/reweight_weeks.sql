-- uses: blocks
SELECT sku_id,
       max(CASE WHEN k = 0 THEN sales END) * 1.0 AS sales_0,
       max(CASE WHEN k = 1 THEN sales END) * 1.0 AS sales_1,
       max(CASE WHEN k = 2 THEN sales END) * 1.0 AS sales_2,
       max(CASE WHEN k = 3 THEN sales END) * 1.0 AS sales_3,
       max(CASE WHEN k = 4 THEN sales END) * 1.0 AS sales_4,
       max(CASE WHEN k = 5 THEN sales END) * 1.0 AS sales_5,
       max(CASE WHEN k = 6 THEN sales END) * 1.0 AS sales_6,
       max(CASE WHEN k = 7 THEN sales END) * 1.0 AS sales_7,
       max(CASE WHEN k = 8 THEN sales END) * 1.1 AS sales_8,
       max(CASE WHEN k = 9 THEN sales END) * 1.2 AS sales_9,
       max(CASE WHEN k = 10 THEN sales END) * 1.0 AS sales_10,
       max(CASE WHEN k = 11 THEN sales END) * 0.6 AS sales_11,
       max(CASE WHEN k = 12 THEN sales END) * 0.7 AS sales_12,
       max(CASE WHEN k = 13 THEN sales END) * 0.8 AS sales_13,
       max(CASE WHEN k = 14 THEN sales END) * 0.9 AS sales_14
FROM spine_weeks GROUP BY sku_id
