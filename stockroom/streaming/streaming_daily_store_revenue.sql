-- Daily revenue per store after the whole sales stream (DuckDB dialect).
SELECT trans_dt, store_key, count(*) AS lines, CAST(sum(sales_amt) AS DECIMAL(38,2)) AS revenue,
       count(*) FILTER (WHERE sales_qty < 0) AS returns
FROM pos_sales WHERE trans_dt IS NOT NULL AND store_key IS NOT NULL
GROUP BY 1, 2
