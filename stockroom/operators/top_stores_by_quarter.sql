-- Ten highest-revenue stores per quarter (DuckDB dialect).
WITH r AS (
    SELECT c.yr_qtr_num, s.store_key, sum(s.sales_amt) AS revenue
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    WHERE s.store_key IS NOT NULL GROUP BY 1, 2
), k AS (
    SELECT yr_qtr_num, store_key, CAST(rank() OVER (PARTITION BY yr_qtr_num ORDER BY revenue DESC) AS INTEGER) AS rank,
           CAST(revenue AS DECIMAL(38,2)) AS revenue,
           CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY yr_qtr_num) AS DOUBLE), 0) AS share
    FROM r WHERE revenue IS NOT NULL
)
SELECT * FROM k WHERE rank <= 10
