-- Sales lines with no stock row on their day (DuckDB dialect).
WITH u AS (
    SELECT s.* FROM pos_sales s
    WHERE s.trans_dt IS NOT NULL AND s.store_key IS NOT NULL AND s.prod_key IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.cal_dt = s.trans_dt AND i.store_key = s.store_key
                      AND i.prod_key = s.prod_key)
)
SELECT store_key, prod_key, count(*) AS unmatched_lines, CAST(sum(sales_amt) AS DECIMAL(38,2)) AS unmatched_amt,
       min(trans_dt) AS first_dt, max(trans_dt) AS last_dt,
       NOT EXISTS (SELECT 1 FROM inventory i WHERE i.store_key = u.store_key AND i.prod_key = u.prod_key) AS never_stocked
FROM u GROUP BY 1, 2
