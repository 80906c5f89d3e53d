-- uses: blocks
-- average rank: values below, plus the mean position among equal values
SELECT frame, sku_id, CAST(win AS INTEGER) AS win,
       CASE WHEN sales_win IS NOT NULL THEN
           CAST(count(sales_win) OVER (PARTITION BY frame, win, category_path ORDER BY sales_win
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           - (CAST(count(*) OVER (PARTITION BY frame, win, category_path, sales_win) AS DOUBLE) - 1) / 2.0
       END AS path_rank
FROM totals
