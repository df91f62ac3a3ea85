-- Product revenue rank and share within category per year (DuckDB dialect).
WITH a AS (SELECT prod_key, min(category_name) AS category_name FROM products WHERE prod_key IS NOT NULL GROUP BY 1),
r AS (
    SELECT c.yr_num, a.category_name, s.prod_key, sum(s.sales_amt) AS revenue
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt LEFT JOIN a ON a.prod_key = s.prod_key
    WHERE s.prod_key IS NOT NULL GROUP BY 1, 2, 3
)
SELECT yr_num, category_name, prod_key, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY yr_num, category_name ORDER BY revenue DESC) AS INTEGER) AS dense_rank,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY yr_num, category_name) AS DOUBLE), 0) AS share
FROM r WHERE revenue IS NOT NULL
