-- Out-of-stock alerts after the whole inventory stream (DuckDB dialect).
SELECT cal_dt, store_key, prod_key, count(*) AS flagged_rows, max(next_delivery_dt) AS next_delivery_dt
FROM inventory
WHERE out_of_stock_flg = 1 AND cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL
GROUP BY 1, 2, 3
