-- Fiscal-month waste per category (DuckDB dialect).
WITH i AS (SELECT DISTINCT * FROM inventory),
a AS (SELECT prod_key, min(category_name) AS category_name FROM products WHERE prod_key IS NOT NULL GROUP BY 1)
SELECT c.yr_mnth_num, a.category_name, CAST(sum(i.waste_qty) AS DECIMAL(38,2)) AS waste_qty,
       count(*) FILTER (WHERE i.waste_qty > 0) AS waste_rows, count(*) AS stock_rows,
       (count(*) FILTER (WHERE i.waste_qty > 0))::DOUBLE / count(*) AS waste_share
FROM i JOIN calendar_days c ON c.cal_dt = i.cal_dt LEFT JOIN a ON a.prod_key = i.prod_key
GROUP BY 1, 2
