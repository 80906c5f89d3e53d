-- uses: blocks
SELECT frame, sku_id, CAST(win AS INTEGER) AS win, sales_win / nullif(CAST(click_win AS DOUBLE), 0) AS sales_per_click
FROM windows
