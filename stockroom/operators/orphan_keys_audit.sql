-- Null and unknown store and product keys in the fact tables (DuckDB dialect).
SELECT 'pos_sales' AS table_name, 'store_key' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE store_key IS NULL) AS null_rows,
       count(*) FILTER (WHERE store_key IS NOT NULL AND store_key NOT IN (SELECT store_key FROM stores WHERE store_key IS NOT NULL)) AS orphan_rows,
       count(DISTINCT store_key) FILTER (WHERE store_key NOT IN (SELECT store_key FROM stores WHERE store_key IS NOT NULL)) AS orphan_keys
FROM pos_sales
UNION ALL
SELECT 'pos_sales', 'prod_key', count(*), count(*) FILTER (WHERE prod_key IS NULL),
       count(*) FILTER (WHERE prod_key IS NOT NULL AND prod_key NOT IN (SELECT prod_key FROM products WHERE prod_key IS NOT NULL)),
       count(DISTINCT prod_key) FILTER (WHERE prod_key NOT IN (SELECT prod_key FROM products WHERE prod_key IS NOT NULL))
FROM pos_sales
UNION ALL
SELECT 'inventory', 'store_key', count(*), count(*) FILTER (WHERE store_key IS NULL),
       count(*) FILTER (WHERE store_key IS NOT NULL AND store_key NOT IN (SELECT store_key FROM stores WHERE store_key IS NOT NULL)),
       count(DISTINCT store_key) FILTER (WHERE store_key NOT IN (SELECT store_key FROM stores WHERE store_key IS NOT NULL))
FROM inventory
UNION ALL
SELECT 'inventory', 'prod_key', count(*), count(*) FILTER (WHERE prod_key IS NULL),
       count(*) FILTER (WHERE prod_key IS NOT NULL AND prod_key NOT IN (SELECT prod_key FROM products WHERE prod_key IS NOT NULL)),
       count(DISTINCT prod_key) FILTER (WHERE prod_key NOT IN (SELECT prod_key FROM products WHERE prod_key IS NOT NULL))
FROM inventory
