-- Runs of consecutive out-of-stock days (DuckDB dialect).
WITH d AS (
    SELECT DISTINCT cal_dt, store_key, prod_key FROM inventory
    WHERE out_of_stock_flg = 1 AND cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL
), g AS (
    SELECT *, cal_dt - CAST(row_number() OVER (PARTITION BY store_key, prod_key ORDER BY cal_dt) AS INTEGER) AS grp FROM d
)
SELECT store_key, prod_key, min(cal_dt) AS start_dt, max(cal_dt) AS end_dt,
       CAST(max(cal_dt) - min(cal_dt) + 1 AS INTEGER) AS days
FROM g GROUP BY store_key, prod_key, grp
