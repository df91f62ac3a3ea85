-- Days a product's daily selling price changed (DuckDB dialect).
WITH d AS (
    SELECT prod_key, trans_dt, max(sales_price) AS p FROM pos_sales
    WHERE sales_qty > 0 AND sales_price IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL
    GROUP BY 1, 2
), l AS (SELECT *, lag(p) OVER (PARTITION BY prod_key ORDER BY trans_dt) AS old FROM d)
SELECT prod_key, trans_dt AS change_dt, old AS old_price, p AS new_price,
       CAST(p - old AS DOUBLE) / nullif(CAST(old AS DOUBLE), 0) AS pct_change
FROM l WHERE old IS NOT NULL AND old <> p
