-- Null and off-calendar dates in the fact tables (DuckDB dialect).
SELECT 'pos_sales' AS table_name, 'trans_dt' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE trans_dt IS NULL) AS null_rows,
       count(*) FILTER (WHERE trans_dt NOT IN (SELECT cal_dt FROM calendar_days)) AS off_rows,
       count(DISTINCT trans_dt) FILTER (WHERE trans_dt NOT IN (SELECT cal_dt FROM calendar_days)) AS off_dates,
       min(trans_dt) FILTER (WHERE trans_dt NOT IN (SELECT cal_dt FROM calendar_days)) AS min_off_dt,
       max(trans_dt) FILTER (WHERE trans_dt NOT IN (SELECT cal_dt FROM calendar_days)) AS max_off_dt
FROM pos_sales
UNION ALL
SELECT 'inventory', 'cal_dt', count(*), count(*) FILTER (WHERE cal_dt IS NULL),
       count(*) FILTER (WHERE cal_dt NOT IN (SELECT cal_dt FROM calendar_days)),
       count(DISTINCT cal_dt) FILTER (WHERE cal_dt NOT IN (SELECT cal_dt FROM calendar_days)),
       min(cal_dt) FILTER (WHERE cal_dt NOT IN (SELECT cal_dt FROM calendar_days)),
       max(cal_dt) FILTER (WHERE cal_dt NOT IN (SELECT cal_dt FROM calendar_days))
FROM inventory
