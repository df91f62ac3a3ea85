-- Next-delivery lead times per store (DuckDB dialect).
WITH i AS (SELECT DISTINCT * FROM inventory WHERE store_key IS NOT NULL),
l AS (SELECT *, next_delivery_dt - cal_dt AS lead FROM i)
SELECT store_key, count(*) AS rows, count(lead) AS dated_rows, avg(lead)::DOUBLE AS avg_lead_days,
       CAST(max(lead) AS INTEGER) AS max_lead_days, count(*) FILTER (WHERE lead < 0) AS past_due_rows,
       count(*) FILTER (WHERE next_delivery_dt IS NULL) AS undated_rows
FROM l GROUP BY 1
