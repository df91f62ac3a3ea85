-- Gap-free daily stock series (DuckDB dialect).
WITH k AS (
    SELECT cal_dt, store_key, prod_key, max(inventory_on_hand_qty) AS v FROM inventory
    WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL AND inventory_on_hand_qty IS NOT NULL
    GROUP BY 1, 2, 3
), span AS (SELECT store_key, prod_key, min(cal_dt) AS f, max(cal_dt) AS l FROM k GROUP BY 1, 2),
d AS (
    SELECT DISTINCT c.cal_dt, s.store_key, s.prod_key FROM span s JOIN calendar_days c ON c.cal_dt BETWEEN s.f AND s.l
)
SELECT d.cal_dt, d.store_key, d.prod_key, arg_max(k.v, k.cal_dt) AS on_hand, max(k.cal_dt) AS source_dt,
       max(k.cal_dt) < d.cal_dt AS is_filled
FROM d JOIN k ON k.store_key = d.store_key AND k.prod_key = d.prod_key AND k.cal_dt <= d.cal_dt
GROUP BY 1, 2, 3
