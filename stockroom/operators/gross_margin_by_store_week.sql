-- Weekly revenue, cost and margin per store (DuckDB dialect).
SELECT c.yr_wk_num, s.store_key,
       CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(s.sales_cost) AS DECIMAL(38,2)) AS cost,
       CAST(sum(s.sales_amt - s.sales_cost) AS DECIMAL(38,2)) AS margin,
       CAST(sum(s.sales_mgrn) AS DECIMAL(38,2)) AS reported_margin,
       CAST(sum(s.sales_amt - s.sales_cost) AS DOUBLE)
         / nullif(CAST(sum(CASE WHEN s.sales_cost IS NOT NULL THEN s.sales_amt END) AS DOUBLE), 0) AS margin_pct,
       count(*) FILTER (WHERE s.sales_mgrn <> s.sales_amt - s.sales_cost) AS mismatch_lines
FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
WHERE s.store_key IS NOT NULL
GROUP BY 1, 2
