-- End-of-week stock rows selected by value (DuckDB dialect).
WITH j AS (SELECT i.*, c.yr_wk_num, c.day_of_wk_num FROM inventory i JOIN calendar_days c ON i.cal_dt = c.cal_dt)
SELECT yr_wk_num, store_key, prod_key, inventory_on_hand_qty AS eow_on_hand, inventory_on_order_qty AS eow_on_order
FROM j
WHERE inventory_on_hand_qty IN (SELECT inventory_on_hand_qty FROM j WHERE day_of_wk_num = '6')
  AND inventory_on_order_qty IN (SELECT inventory_on_order_qty FROM j WHERE day_of_wk_num = '6')
