-- One row per product (DuckDB dialect).
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY prod_key ORDER BY status_code NULLS LAST, prod_name NULLS LAST) AS rn
    FROM products WHERE prod_key IS NOT NULL
), v AS (
    SELECT prod_key, count(*) AS versions FROM (SELECT DISTINCT * FROM products WHERE prod_key IS NOT NULL) GROUP BY 1
), s AS (SELECT prod_key, count(DISTINCT status_code) > 1 AS status_changed FROM products WHERE prod_key IS NOT NULL GROUP BY 1)
SELECT r.prod_key, regexp_replace(prod_name, '^\s+|\s+$', '', 'g') AS prod_name,
       regexp_replace(brand_name, '^\s+|\s+$', '', 'g') AS brand_name, status_code, status_code_name,
       category_key, category_name, subcategory_key, subcategory_name, v.versions, s.status_changed
FROM r JOIN v USING (prod_key) JOIN s USING (prod_key) WHERE rn = 1
