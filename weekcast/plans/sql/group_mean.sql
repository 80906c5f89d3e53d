-- uses: blocks
SELECT frame, sku_id, CAST(win AS INTEGER) AS win, path_sales_mean FROM totals
