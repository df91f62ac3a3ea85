-- Steps between stock counts per fiscal month and store, each with its sales and waste found by date.
WITH counts AS (
  SELECT cal_dt, store_key, prod_key, max(inventory_on_hand_qty) AS on_hand
  FROM inventory
  WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL AND inventory_on_hand_qty IS NOT NULL
  GROUP BY ALL
), steps AS (
  SELECT *, lag(cal_dt) OVER w AS since, on_hand - lag(on_hand) OVER w AS change
  FROM counts WINDOW w AS (PARTITION BY store_key, prod_key ORDER BY cal_dt)
), waste AS (
  SELECT cal_dt, store_key, prod_key, max(waste_qty) AS waste FROM inventory GROUP BY ALL
), sold AS (
  SELECT s.store_key, s.prod_key, s.cal_dt, sum(l.sales_qty) AS qty
  FROM steps s JOIN pos_sales l
    ON l.store_key = s.store_key AND l.prod_key = s.prod_key AND l.trans_dt > s.since AND l.trans_dt <= s.cal_dt
  GROUP BY ALL
), wasted AS (
  SELECT s.store_key, s.prod_key, s.cal_dt, sum(w.waste) AS qty
  FROM steps s JOIN waste w
    ON w.store_key = s.store_key AND w.prod_key = s.prod_key AND w.cal_dt > s.since AND w.cal_dt <= s.cal_dt
  GROUP BY ALL
), moves AS (
  SELECT s.cal_dt, s.store_key, s.change, coalesce(a.qty, 0) AS sold, coalesce(b.qty, 0) AS wasted,
         s.change + coalesce(a.qty, 0) + coalesce(b.qty, 0) AS move
  FROM steps s LEFT JOIN sold a USING (store_key, prod_key, cal_dt) LEFT JOIN wasted b USING (store_key, prod_key, cal_dt)
  WHERE s.since IS NOT NULL
)
SELECT yr_mnth_num, store_key, count(*) AS steps, sum(change)::DECIMAL(38,2) AS stock_change,
       sum(sold)::DECIMAL(38,2) AS sold, sum(wasted)::DECIMAL(38,2) AS wasted,
       sum(greatest(move, 0))::DECIMAL(38,2) AS received, sum(greatest(-move, 0))::DECIMAL(38,2) AS missing
FROM moves JOIN (SELECT DISTINCT cal_dt, yr_mnth_num FROM calendar_days WHERE yr_mnth_num IS NOT NULL) USING (cal_dt)
GROUP BY yr_mnth_num, store_key
