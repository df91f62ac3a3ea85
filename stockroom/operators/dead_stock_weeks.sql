-- Runs of four or more stocked weeks without a sale (DuckDB dialect).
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
), sold AS (
    SELECT DISTINCT c.yr_wk_num, s.store_key, s.prod_key FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    WHERE s.sales_qty > 0
), idle AS (
    SELECT cl.*, wk.i FROM cl JOIN wk USING (yr_wk_num)
    WHERE cl.h > 0 AND NOT EXISTS (SELECT 1 FROM sold WHERE sold.yr_wk_num = cl.yr_wk_num
                                   AND sold.store_key = cl.store_key AND sold.prod_key = cl.prod_key)
), g AS (SELECT *, i - row_number() OVER (PARTITION BY store_key, prod_key ORDER BY i) AS grp FROM idle)
SELECT store_key, prod_key, min(yr_wk_num) AS first_wk, max(yr_wk_num) AS last_wk, CAST(count(*) AS INTEGER) AS weeks,
       arg_max(h, i) AS closing_on_hand
FROM g GROUP BY store_key, prod_key, grp HAVING count(*) >= 4
