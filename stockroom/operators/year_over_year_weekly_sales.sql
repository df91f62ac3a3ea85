-- Weekly store revenue against the previous fiscal year (DuckDB dialect).
WITH r AS (
    SELECT c.yr_num, c.wk_num, s.store_key, CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS revenue
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    WHERE s.store_key IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.yr_num, a.wk_num, a.store_key, a.revenue, b.revenue AS prior_revenue,
       CAST(a.revenue - b.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) AS yoy_change
FROM r a LEFT JOIN r b ON b.yr_num = a.yr_num - 1 AND b.wk_num = a.wk_num AND b.store_key = a.store_key
