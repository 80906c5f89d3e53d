-- uses: blocks
SELECT frame, sku_id, CAST(win AS INTEGER) AS win,
       CAST(click_win AS DOUBLE) / nullif(CAST(goods_click_total AS DOUBLE), 0) AS click_share
FROM totals
