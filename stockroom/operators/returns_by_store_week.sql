-- Weekly returns per store (DuckDB dialect).
SELECT c.yr_wk_num, s.store_key,
       count(*) FILTER (WHERE s.sales_qty < 0) AS return_lines,
       CAST(coalesce(-sum(s.sales_qty) FILTER (WHERE s.sales_qty < 0), 0) AS DECIMAL(38,2)) AS return_qty,
       CAST(coalesce(-sum(s.sales_amt) FILTER (WHERE s.sales_qty < 0), 0) AS DECIMAL(38,2)) AS return_amt,
       CAST(coalesce(sum(s.sales_amt) FILTER (WHERE s.sales_qty > 0), 0) AS DECIMAL(38,2)) AS sale_amt,
       CAST(coalesce(-sum(s.sales_amt) FILTER (WHERE s.sales_qty < 0), 0) AS DOUBLE)
         / nullif(CAST(coalesce(sum(s.sales_amt) FILTER (WHERE s.sales_qty > 0), 0) AS DOUBLE), 0) AS return_rate
FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
WHERE s.store_key IS NOT NULL
GROUP BY 1, 2
