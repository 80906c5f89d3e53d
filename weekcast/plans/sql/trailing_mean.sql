-- uses: blocks
SELECT frame, sku_id, (s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7) / 8.0 AS mean_sale FROM lag_wide
