-- Store-product days with stock below units sold (DuckDB dialect).
WITH i AS (
    SELECT cal_dt, store_key, prod_key, min(inventory_on_hand_qty) AS on_hand,
           coalesce(bool_or(out_of_stock_flg = 1), false) AS oos
    FROM inventory WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL
    GROUP BY 1, 2, 3
), s AS (
    SELECT trans_dt AS cal_dt, store_key, prod_key, sum(sales_qty) AS sold FROM pos_sales
    WHERE trans_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY 1, 2, 3
)
SELECT i.cal_dt, i.store_key, i.prod_key, i.on_hand, CAST(s.sold AS DECIMAL(38,2)) AS sold_qty,
       CAST(s.sold - i.on_hand AS DECIMAL(38,2)) AS shortfall, i.oos AS out_of_stock
FROM i JOIN s USING (cal_dt, store_key, prod_key)
WHERE i.on_hand IS NOT NULL AND s.sold IS NOT NULL AND i.on_hand < s.sold
