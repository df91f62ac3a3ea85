-- Stock series with missing calendar days (DuckDB dialect).
WITH i AS (
    SELECT i.cal_dt, i.store_key, i.prod_key FROM inventory i
    WHERE i.store_key IS NOT NULL AND i.prod_key IS NOT NULL
      AND i.cal_dt IN (SELECT cal_dt FROM calendar_days)
), p AS (
    SELECT store_key, prod_key, min(cal_dt) AS first_dt, max(cal_dt) AS last_dt,
           count(DISTINCT cal_dt) AS present_days, count(*) AS n
    FROM i GROUP BY 1, 2
)
SELECT p.store_key, p.prod_key, p.first_dt, p.last_dt,
       (SELECT count(DISTINCT cal_dt) FROM calendar_days c WHERE c.cal_dt BETWEEN p.first_dt AND p.last_dt) AS expected_days,
       p.present_days,
       (SELECT count(DISTINCT cal_dt) FROM calendar_days c WHERE c.cal_dt BETWEEN p.first_dt AND p.last_dt) - p.present_days AS missing_days,
       p.n - p.present_days AS duplicate_rows
FROM p
