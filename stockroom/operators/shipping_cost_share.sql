-- Monthly shipping cost share per store (DuckDB dialect).
SELECT c.yr_mnth_num, s.store_key, count(*) AS lines, count(s.ship_cost) AS shipped_lines,
       CAST(sum(s.ship_cost) AS DECIMAL(38,2)) AS ship_cost,
       CAST(sum(s.sales_amt) FILTER (WHERE s.ship_cost IS NOT NULL) AS DECIMAL(38,2)) AS shipped_amt,
       CAST(sum(s.ship_cost) AS DOUBLE)
         / nullif(CAST(sum(s.sales_amt) FILTER (WHERE s.ship_cost IS NOT NULL) AS DOUBLE), 0) AS ship_share
FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
WHERE s.store_key IS NOT NULL
GROUP BY 1, 2
