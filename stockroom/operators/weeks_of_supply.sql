-- Closing stock over average weekly units of four calendar weeks (DuckDB dialect).
-- Calendar rows without a week number form one week of their own.
WITH wk AS (
    SELECT yr_wk_num, row_number() OVER (ORDER BY yr_wk_num) - 1 AS i
    FROM (SELECT DISTINCT yr_wk_num FROM calendar_days WHERE yr_wk_num IS NOT NULL)
), cl AS (
    SELECT yr_wk_num, store_key, prod_key, h FROM (
        SELECT c.yr_wk_num, i.store_key, i.prod_key, i.inventory_on_hand_qty AS h,
               row_number() OVER (PARTITION BY c.yr_wk_num, i.store_key, i.prod_key
                                  ORDER BY i.cal_dt DESC, i.inventory_on_hand_qty DESC) AS rn
        FROM inventory i JOIN calendar_days c ON i.cal_dt = c.cal_dt
        WHERE i.store_key IS NOT NULL AND i.prod_key IS NOT NULL AND i.inventory_on_hand_qty IS NOT NULL)
    WHERE rn = 1
), u AS (
    SELECT c.yr_wk_num, s.store_key, s.prod_key, coalesce(sum(s.sales_qty), 0) AS units
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL GROUP BY 1, 2, 3
), a AS (
    SELECT cl.yr_wk_num, cl.store_key, cl.prod_key, cl.h,
           CASE WHEN cl.yr_wk_num IS NULL THEN
               coalesce((SELECT sum(u.units) FROM u WHERE u.yr_wk_num IS NULL AND u.store_key = cl.store_key
                         AND u.prod_key = cl.prod_key), 0)::DOUBLE / 4
           ELSE
               coalesce((SELECT sum(u.units) FROM u JOIN wk w2 ON w2.yr_wk_num = u.yr_wk_num
                         WHERE u.store_key = cl.store_key AND u.prod_key = cl.prod_key
                           AND w2.i BETWEEN w.i - 3 AND w.i), 0)::DOUBLE / 4
           END AS avg_weekly_units
    FROM cl LEFT JOIN wk w ON w.yr_wk_num = cl.yr_wk_num
)
SELECT yr_wk_num, store_key, prod_key, h AS on_hand, avg_weekly_units,
       CASE WHEN avg_weekly_units > 0 THEN CAST(h AS DOUBLE) / avg_weekly_units END AS weeks_of_supply
FROM a
