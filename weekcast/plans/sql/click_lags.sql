-- uses: blocks
SELECT frame, sku_id, CAST(win AS INTEGER) AS win, CAST(click_win AS BIGINT) AS click_win FROM windows
