-- Quarterly brand share within category (DuckDB dialect).
WITH p AS (
    SELECT prod_key, category_name, upper(trim(brand_name)) AS brand FROM products WHERE prod_key IS NOT NULL
), attrs AS (
    SELECT prod_key, category_name, brand FROM (
        SELECT *, row_number() OVER (PARTITION BY prod_key ORDER BY category_name NULLS LAST, brand NULLS LAST) AS rn
        FROM p) WHERE rn = 1
), g AS (
    SELECT c.yr_qtr_num, a.category_name, a.brand, CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS revenue
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    LEFT JOIN attrs a ON a.prod_key = s.prod_key
    GROUP BY 1, 2, 3
)
SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY yr_qtr_num, category_name) AS DOUBLE), 0) AS share
FROM g
