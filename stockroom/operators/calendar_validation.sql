-- Fiscal-week checks of the calendar (DuckDB dialect).
WITH w AS (
    SELECT yr_wk_num, count(*) AS day_rows, count(DISTINCT cal_dt) AS distinct_days,
           min(cal_dt) AS first_dt, max(cal_dt) AS last_dt,
           count(*) FILTER (WHERE trim(day_of_wk_num) = '6') AS week_end_rows,
           max(cal_dt) FILTER (WHERE trim(day_of_wk_num) = '6') AS we
    FROM calendar_days GROUP BY 1
)
SELECT a.yr_wk_num, a.day_rows, a.distinct_days, a.first_dt, a.last_dt, a.week_end_rows,
       a.day_rows = 7 AND a.distinct_days = 7 AND a.last_dt - a.first_dt = 6 AND a.week_end_rows = 1
       AND coalesce(a.we = a.last_dt, false)
       AND NOT EXISTS (SELECT 1 FROM w b WHERE b.yr_wk_num IS DISTINCT FROM a.yr_wk_num
                       AND b.first_dt <= a.last_dt AND a.first_dt <= b.last_dt) AS is_valid
FROM w a
