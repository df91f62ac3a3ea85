-- Yearly revenue per square foot per store (DuckDB dialect).
WITH z AS (SELECT store_key, max(store_size) AS store_size FROM stores WHERE store_key IS NOT NULL GROUP BY 1),
r AS (
    SELECT c.yr_num, s.store_key, CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS revenue, z.store_size,
           CAST(sum(s.sales_amt) AS DOUBLE) / CAST(z.store_size AS DOUBLE) AS revenue_per_sqft
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt JOIN z ON z.store_key = s.store_key
    WHERE z.store_size > 0
    GROUP BY 1, 2, 4
)
SELECT *, CAST(rank() OVER (PARTITION BY yr_num ORDER BY revenue_per_sqft DESC NULLS LAST) AS INTEGER) AS size_rank FROM r
