-- One clean row per store (DuckDB dialect).
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY store_size DESC NULLS LAST, store_desc NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store_key) AS n
    FROM stores WHERE store_key IS NOT NULL
), v AS (SELECT store_key, count(*) AS versions FROM (SELECT DISTINCT * FROM stores WHERE store_key IS NOT NULL) GROUP BY 1)
SELECT r.store_key, regexp_replace(store_num, '^\s+|\s+$', '', 'g') AS store_num,
       regexp_replace(store_desc, '^\s+|\s+$', '', 'g') AS store_desc,
       regexp_replace(city, '^\s+|\s+$', '', 'g') AS city,
       upper(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region,
       cntry_cd, store_type_cd, frnchs_flg, store_size, market_key, submarket_key, v.versions,
       coalesce(length(store_num) > 30, false) OR coalesce(length(store_desc) > 150, false)
         OR coalesce(length(addr) > 500, false) OR coalesce(length(city) > 50, false)
         OR coalesce(length(postal_zip_cd) > 10, false) AS over_limit
FROM r JOIN v USING (store_key) WHERE rn = 1
