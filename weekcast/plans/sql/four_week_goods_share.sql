-- uses: blocks
SELECT sku_id, CAST(sales_win AS BIGINT) AS units_4w, CAST(goods_sales_total AS BIGINT) AS goods_units_4w,
       sales_win / nullif(goods_sales_total, 0) AS share_4w
FROM totals WHERE frame = 'score' AND win = 4
