-- Five best-selling products per store and week (DuckDB dialect).
WITH ws AS (
    SELECT c.yr_wk_num, s.store_key, s.prod_key, CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS total_sale_amt
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL
    GROUP BY 1, 2, 3
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY yr_wk_num, store_key ORDER BY total_sale_amt DESC, prod_key) AS INTEGER) AS rank
    FROM ws WHERE total_sale_amt IS NOT NULL
)
SELECT yr_wk_num, store_key, rank, prod_key, total_sale_amt FROM r WHERE rank <= 5
