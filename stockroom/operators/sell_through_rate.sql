-- Weekly sell-through per store and product (DuckDB dialect).
WITH ws AS (
    SELECT c.yr_wk_num, s.store_key, s.prod_key, CAST(sum(s.sales_qty) AS DECIMAL(38,2)) AS u
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL GROUP BY 1, 2, 3
), cl AS (
    SELECT yr_wk_num, store_key, prod_key, max_by(h, (cal_dt, h)) AS h FROM (
        SELECT c.yr_wk_num, i.store_key, i.prod_key, i.cal_dt, i.inventory_on_hand_qty AS h
        FROM inventory i JOIN calendar_days c ON i.cal_dt = c.cal_dt
        WHERE i.store_key IS NOT NULL AND i.prod_key IS NOT NULL AND i.inventory_on_hand_qty IS NOT NULL)
    GROUP BY 1, 2, 3
)
SELECT ws.yr_wk_num, ws.store_key, ws.prod_key, ws.u AS units_sold, cl.h AS closing_on_hand,
       CASE WHEN ws.u + cl.h > 0 THEN CAST(ws.u AS DOUBLE) / CAST(ws.u + cl.h AS DOUBLE) END AS sell_through
FROM ws JOIN cl USING (yr_wk_num, store_key, prod_key) WHERE ws.u IS NOT NULL
