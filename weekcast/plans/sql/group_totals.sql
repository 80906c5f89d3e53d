-- uses: blocks
SELECT frame, sku_id, CAST(win AS INTEGER) AS win, goods_sales_total, cat1_sales_total, path_sales_total,
       brand_sales_total, CAST(goods_click_total AS BIGINT) AS goods_click_total
FROM totals
