-- Closing stock per week, store and product (DuckDB dialect).
WITH j AS (
    SELECT c.yr_wk_num, i.store_key, i.prod_key, i.cal_dt, i.inventory_on_hand_qty AS h,
           i.inventory_on_order_qty AS o, trim(c.day_of_wk_num) AS dow
    FROM inventory i JOIN calendar_days c ON i.cal_dt = c.cal_dt
    WHERE i.store_key IS NOT NULL AND i.prod_key IS NOT NULL AND i.inventory_on_hand_qty IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY yr_wk_num, store_key, prod_key
                                 ORDER BY cal_dt DESC, h DESC, o DESC NULLS LAST, dow DESC NULLS LAST) AS rn,
           count(DISTINCT cal_dt) OVER (PARTITION BY yr_wk_num, store_key, prod_key) AS n
    FROM j
)
SELECT yr_wk_num, store_key, prod_key, cal_dt AS closing_dt, h AS on_hand, o AS on_order,
       coalesce(dow = '6', false) AS is_week_end, n AS rows_in_week
FROM r WHERE rn = 1
