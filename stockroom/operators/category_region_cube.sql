-- Yearly revenue cube over category and country (DuckDB dialect).
WITH p AS (SELECT prod_key, min(category_name) AS category_name FROM products WHERE prod_key IS NOT NULL GROUP BY 1),
st AS (SELECT store_key, min(cntry_cd) AS cntry_cd FROM stores WHERE store_key IS NOT NULL GROUP BY 1),
l AS (
    SELECT c.yr_num, p.category_name, st.cntry_cd, s.sales_amt, s.sales_qty
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    LEFT JOIN p ON p.prod_key = s.prod_key LEFT JOIN st ON st.store_key = s.store_key
)
SELECT yr_num, grouping(category_name) = 0 AS by_category, grouping(cntry_cd) = 0 AS by_country,
       category_name, cntry_cd, CAST(sum(sales_amt) AS DECIMAL(38,2)) AS total_sale_amt,
       CAST(sum(sales_qty) AS DECIMAL(38,2)) AS total_sale_qty, count(*) AS lines
FROM l GROUP BY GROUPING SETS ((yr_num, category_name, cntry_cd), (yr_num, category_name), (yr_num, cntry_cd), (yr_num))
