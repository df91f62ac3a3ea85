-- Yearly discount depth per category (DuckDB dialect).
WITH attrs AS (
    SELECT prod_key, min(category_name) AS category_name FROM products
    WHERE prod_key IS NOT NULL GROUP BY prod_key
)
SELECT c.yr_num, a.category_name, count(*) AS lines,
       count(*) FILTER (WHERE coalesce(s.discount, 0) > 0) AS discounted_lines,
       CAST(sum(coalesce(s.discount, 0)) AS DECIMAL(38,2)) AS discount_amt,
       CAST(sum(s.sales_amt + coalesce(s.discount, 0)) AS DECIMAL(38,2)) AS gross_amt,
       CAST(sum(coalesce(s.discount, 0)) AS DOUBLE)
         / nullif(CAST(sum(s.sales_amt + coalesce(s.discount, 0)) AS DOUBLE), 0) AS discount_rate
FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
LEFT JOIN attrs a ON a.prod_key = s.prod_key
WHERE s.sales_amt IS NOT NULL
GROUP BY 1, 2
