-- Weekly stock health per store (DuckDB dialect).
WITH w AS (SELECT DISTINCT cal_dt, yr_wk_num FROM calendar_days),
d AS (
    SELECT cal_dt, store_key, prod_key, coalesce(bool_or(out_of_stock_flg = 1), false) AS oos,
           min(inventory_on_hand_qty) AS h
    FROM inventory WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY 1, 2, 3
), u AS (
    SELECT trans_dt AS cal_dt, store_key, prod_key, sum(sales_qty) AS sold FROM pos_sales
    WHERE trans_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY 1, 2, 3
), pw AS (
    SELECT w.yr_wk_num, d.store_key, count(*) AS stock_days, count(*) FILTER (WHERE d.oos) AS oos_days,
           count(*) FILTER (WHERE coalesce(d.h < u.sold, false)) AS low_stock_days
    FROM d JOIN w ON w.cal_dt = d.cal_dt
    LEFT JOIN u ON u.cal_dt = d.cal_dt AND u.store_key = d.store_key AND u.prod_key = d.prod_key
    GROUP BY 1, 2
), ws AS (
    SELECT w.yr_wk_num, i.store_key, CAST(sum(i.waste_qty) AS DECIMAL(38,2)) AS waste_qty
    FROM (SELECT DISTINCT * FROM inventory WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL) i
    JOIN w ON w.cal_dt = i.cal_dt GROUP BY 1, 2
)
SELECT pw.yr_wk_num, pw.store_key, pw.stock_days, pw.oos_days, pw.oos_days::DOUBLE / pw.stock_days AS oos_rate,
       pw.low_stock_days, ws.waste_qty
FROM pw LEFT JOIN ws ON ws.yr_wk_num IS NOT DISTINCT FROM pw.yr_wk_num AND ws.store_key = pw.store_key
