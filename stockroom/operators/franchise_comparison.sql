-- Franchised against company-run stores by year (DuckDB dialect).
WITH f AS (SELECT store_key, bool_and(frnchs_flg) AS frnchs_flg FROM stores WHERE store_key IS NOT NULL GROUP BY 1)
SELECT c.yr_num, f.frnchs_flg, count(DISTINCT s.store_key) AS stores,
       CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(s.sales_amt) AS DOUBLE) / count(DISTINCT s.store_key) AS revenue_per_store
FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
LEFT JOIN f ON f.store_key = s.store_key
WHERE s.store_key IS NOT NULL
GROUP BY 1, 2
