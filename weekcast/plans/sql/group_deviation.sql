-- uses: blocks
SELECT frame, sku_id, CAST(win AS INTEGER) AS win, sales_win - path_sales_mean AS path_deviation FROM totals
