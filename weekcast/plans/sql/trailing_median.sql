-- uses: blocks
SELECT frame, sku_id,
       CASE WHEN (s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7) IS NOT NULL
            THEN (list_sort([s0, s1, s2, s3, s4, s5, s6, s7])[4] + list_sort([s0, s1, s2, s3, s4, s5, s6, s7])[5]) / 2.0
       END AS median_sale
FROM lag_wide
