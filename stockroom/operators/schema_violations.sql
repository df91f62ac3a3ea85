-- Declared NOT NULL and varchar limits broken per column (DuckDB dialect).
SELECT 'calendar_days' AS table_name, 'cal_dt' AS column_name, 'not_null' AS rule,
       CAST(NULL AS BIGINT) AS max_length, count(*) FILTER (WHERE cal_dt IS NULL) AS violations FROM calendar_days
UNION ALL SELECT 'calendar_days', 'cal_type_desc', 'max_length', 20, count(*) FILTER (WHERE length(cal_type_desc) > 20) FROM calendar_days
UNION ALL SELECT 'calendar_days', 'day_of_wk_num', 'max_length', 30, count(*) FILTER (WHERE length(day_of_wk_num) > 30) FROM calendar_days
UNION ALL SELECT 'stores', 'store_num', 'max_length', 30, count(*) FILTER (WHERE length(store_num) > 30) FROM stores
UNION ALL SELECT 'stores', 'store_desc', 'max_length', 150, count(*) FILTER (WHERE length(store_desc) > 150) FROM stores
UNION ALL SELECT 'stores', 'addr', 'max_length', 500, count(*) FILTER (WHERE length(addr) > 500) FROM stores
UNION ALL SELECT 'stores', 'city', 'max_length', 50, count(*) FILTER (WHERE length(city) > 50) FROM stores
UNION ALL SELECT 'stores', 'region', 'max_length', 100, count(*) FILTER (WHERE length(region) > 100) FROM stores
UNION ALL SELECT 'stores', 'cntry_cd', 'max_length', 30, count(*) FILTER (WHERE length(cntry_cd) > 30) FROM stores
UNION ALL SELECT 'stores', 'cntry_nm', 'max_length', 150, count(*) FILTER (WHERE length(cntry_nm) > 150) FROM stores
UNION ALL SELECT 'stores', 'postal_zip_cd', 'max_length', 10, count(*) FILTER (WHERE length(postal_zip_cd) > 10) FROM stores
UNION ALL SELECT 'stores', 'prov_state_desc', 'max_length', 30, count(*) FILTER (WHERE length(prov_state_desc) > 30) FROM stores
UNION ALL SELECT 'stores', 'prov_state_cd', 'max_length', 30, count(*) FILTER (WHERE length(prov_state_cd) > 30) FROM stores
UNION ALL SELECT 'stores', 'store_type_cd', 'max_length', 30, count(*) FILTER (WHERE length(store_type_cd) > 30) FROM stores
UNION ALL SELECT 'stores', 'store_type_desc', 'max_length', 150, count(*) FILTER (WHERE length(store_type_desc) > 150) FROM stores
UNION ALL SELECT 'stores', 'market_name', 'max_length', 150, count(*) FILTER (WHERE length(market_name) > 150) FROM stores
UNION ALL SELECT 'stores', 'submarket_name', 'max_length', 150, count(*) FILTER (WHERE length(submarket_name) > 150) FROM stores
