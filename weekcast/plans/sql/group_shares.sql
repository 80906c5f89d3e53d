-- uses: blocks
SELECT frame, sku_id, CAST(win AS INTEGER) AS win,
       sales_win / nullif(goods_sales_total, 0) AS goods_share,
       sales_win / nullif(brand_sales_total, 0) AS brand_share,
       sales_win / nullif(cat1_sales_total, 0) AS cat1_share,
       sales_win / nullif(path_sales_total, 0) AS path_share
FROM totals
