-- First and last sale and stock dates per product (DuckDB dialect).
WITH k AS (
    SELECT prod_key FROM products UNION SELECT prod_key FROM pos_sales UNION SELECT prod_key FROM inventory
)
SELECT k.prod_key,
       (SELECT min(trans_dt) FROM pos_sales s WHERE s.prod_key = k.prod_key AND s.sales_qty > 0) AS first_sale_dt,
       (SELECT max(trans_dt) FROM pos_sales s WHERE s.prod_key = k.prod_key AND s.sales_qty > 0) AS last_sale_dt,
       (SELECT min(cal_dt) FROM inventory i WHERE i.prod_key = k.prod_key) AS first_stock_dt,
       (SELECT max(cal_dt) FROM inventory i WHERE i.prod_key = k.prod_key) AS last_stock_dt,
       (SELECT count(DISTINCT store_key) FROM inventory i WHERE i.prod_key = k.prod_key) AS stores_stocking,
       EXISTS (SELECT 1 FROM products p WHERE p.prod_key = k.prod_key) AS in_dimension,
       EXISTS (SELECT 1 FROM products p WHERE p.prod_key = k.prod_key AND p.status_code = 2) AS discontinued
FROM k WHERE k.prod_key IS NOT NULL
