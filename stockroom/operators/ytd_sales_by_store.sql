-- Fiscal year-to-date revenue per store (DuckDB dialect).
WITH r AS (
    SELECT c.yr_num, c.wk_num, s.store_key, CAST(coalesce(sum(s.sales_amt), 0) AS DECIMAL(38,2)) AS week_revenue
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    WHERE s.store_key IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.*, (SELECT CAST(sum(b.week_revenue) AS DECIMAL(38,2)) FROM r b
             WHERE b.store_key = a.store_key AND b.yr_num IS NOT DISTINCT FROM a.yr_num
               AND (b.wk_num <= a.wk_num OR (a.wk_num IS NULL AND b.wk_num IS NULL))) AS ytd_revenue
FROM r a
