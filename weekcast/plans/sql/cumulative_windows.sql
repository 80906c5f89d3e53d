-- uses: blocks
SELECT frame, sku_id, CAST(win AS INTEGER) AS win, sales_win, CAST(cart_win AS BIGINT) AS cart_win,
       CAST(favorites_win AS BIGINT) AS favorites_win, CAST(uv_win AS BIGINT) AS uv_win
FROM windows
