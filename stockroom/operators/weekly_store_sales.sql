-- Weekly sales totals per store (DuckDB dialect).
SELECT c.yr_wk_num, s.store_key, count(*) AS lines,
       count(DISTINCT CASE WHEN s.trans_id IS NOT NULL THEN (s.trans_id, s.trans_dt) END) AS baskets,
       count(DISTINCT s.prod_key) AS products,
       CAST(sum(s.sales_qty) AS DECIMAL(38,2)) AS total_sale_qty,
       CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS total_sale_amt,
       CAST(sum(s.sales_cost) AS DECIMAL(38,2)) AS cost_of_wk
FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
WHERE s.store_key IS NOT NULL
GROUP BY 1, 2
