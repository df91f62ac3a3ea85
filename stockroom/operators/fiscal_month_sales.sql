-- Fiscal-month sales per store and product (DuckDB dialect).
SELECT c.yr_mnth_num, s.store_key, s.prod_key,
       CAST(sum(s.sales_qty) AS DECIMAL(38,2)) AS total_sale_qty,
       CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS total_sale_amt,
       CAST(sum(s.sales_cost) AS DECIMAL(38,2)) AS cost,
       count(DISTINCT s.trans_dt) AS selling_days
FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL
GROUP BY 1, 2, 3
