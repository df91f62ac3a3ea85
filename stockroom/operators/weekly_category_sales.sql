-- Weekly units and revenue per category and subcategory (DuckDB dialect).
WITH attrs AS (
    SELECT prod_key, arg_min(category_name, ordkey) AS category_name,
           arg_min(subcategory_name, ordkey) AS subcategory_name
    FROM (SELECT *, row_number() OVER (PARTITION BY prod_key
                 ORDER BY category_name NULLS LAST, subcategory_name NULLS LAST) AS ordkey
          FROM products WHERE prod_key IS NOT NULL)
    GROUP BY prod_key
)
SELECT c.yr_wk_num, a.category_name, a.subcategory_name, count(*) AS lines,
       CAST(sum(s.sales_qty) AS DECIMAL(38,2)) AS total_sale_qty,
       CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS total_sale_amt,
       count(DISTINCT s.prod_key) AS products
FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
LEFT JOIN attrs a ON a.prod_key = s.prod_key
GROUP BY 1, 2, 3
