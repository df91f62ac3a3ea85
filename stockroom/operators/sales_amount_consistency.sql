-- Lines whose amount disagrees with quantity x price - discount (DuckDB dialect).
WITH e AS (
    SELECT *, CAST(round(sales_qty * sales_price - coalesce(discount, 0), 2) AS DECIMAL(38,2)) AS expected_amt
    FROM pos_sales WHERE sales_qty IS NOT NULL AND sales_price IS NOT NULL AND sales_amt IS NOT NULL
)
SELECT trans_id, store_key, prod_key, trans_dt, sales_qty, sales_price, discount, sales_amt, expected_amt,
       CAST(sales_amt - expected_amt AS DECIMAL(38,2)) AS diff
FROM e WHERE abs(sales_amt - expected_amt) > 0.01
