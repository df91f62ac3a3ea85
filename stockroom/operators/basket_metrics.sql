-- Weekly basket metrics per store (DuckDB dialect).
WITH b AS (
    SELECT c.yr_wk_num, s.store_key, s.trans_dt, s.trans_id, count(*) AS n, sum(s.sales_amt) AS amt
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    WHERE s.store_key IS NOT NULL AND s.trans_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT yr_wk_num, store_key, count(*) AS baskets, sum(n)::BIGINT AS lines,
       sum(n)::DOUBLE / count(*) AS avg_lines,
       CAST(sum(amt) AS DOUBLE) / count(*) AS avg_basket_amt,
       CAST(max(amt) AS DECIMAL(38,2)) AS max_basket_amt,
       count(*) FILTER (WHERE n = 1) AS single_line_baskets
FROM b GROUP BY 1, 2
