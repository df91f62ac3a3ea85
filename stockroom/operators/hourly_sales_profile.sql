-- Revenue by weekday and hour (DuckDB dialect).
WITH x AS (
    SELECT trim(c.day_of_wk_num) AS day_of_wk_num, CAST(s.trans_time // 10000 AS INTEGER) AS hour,
           count(*) AS lines, CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS total_sale_amt
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    WHERE s.trans_time >= 0 AND s.trans_time // 10000 <= 23 AND (s.trans_time // 100) % 100 <= 59
      AND s.trans_time % 100 <= 59
    GROUP BY 1, 2
)
SELECT *, CAST(total_sale_amt AS DOUBLE) / nullif(CAST(sum(total_sale_amt) OVER () AS DOUBLE), 0) AS amt_share
FROM x
