-- Missing or impossible times of day per store (DuckDB dialect).
WITH v AS (
    SELECT *, trans_time >= 0 AND trans_time // 10000 <= 23 AND (trans_time // 100) % 100 <= 59
              AND trans_time % 100 <= 59 AS ok
    FROM pos_sales
)
SELECT store_key, count(*) AS lines, count(*) FILTER (WHERE trans_time IS NULL) AS null_times,
       count(*) FILTER (WHERE trans_time IS NOT NULL AND NOT ok) AS invalid_times,
       min(trans_time) FILTER (WHERE ok) AS earliest, max(trans_time) FILTER (WHERE ok) AS latest
FROM v GROUP BY 1
