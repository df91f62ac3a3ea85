-- Weekly out-of-stock share of stock days per store (DuckDB dialect).
WITH d AS (
    SELECT cal_dt, store_key, prod_key, bool_or(out_of_stock_flg = 1) AS oos FROM inventory
    WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY 1, 2, 3
), w AS (SELECT DISTINCT cal_dt, yr_wk_num FROM calendar_days)
SELECT w.yr_wk_num, d.store_key, count(*) AS stock_days, count(*) FILTER (WHERE d.oos) AS oos_days,
       (count(*) FILTER (WHERE d.oos))::DOUBLE / count(*) AS oos_rate, count(DISTINCT d.prod_key) AS products
FROM d JOIN w ON w.cal_dt = d.cal_dt GROUP BY 1, 2
