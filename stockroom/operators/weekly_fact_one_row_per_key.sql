-- Weekly sales with the week's closing stock, one row per key (DuckDB dialect).
WITH ws AS (
    SELECT c.yr_wk_num, s.store_key, s.prod_key, sum(s.sales_qty) AS q, sum(s.sales_amt) AS a, sum(s.sales_cost) AS cost
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL GROUP BY 1, 2, 3
), cl AS (
    SELECT yr_wk_num, store_key, prod_key, h, o FROM (
        SELECT c.yr_wk_num, i.store_key, i.prod_key, i.inventory_on_hand_qty AS h, i.inventory_on_order_qty AS o,
               row_number() OVER (PARTITION BY c.yr_wk_num, i.store_key, i.prod_key
                                  ORDER BY i.cal_dt DESC, i.inventory_on_hand_qty DESC, i.inventory_on_order_qty DESC NULLS LAST) AS rn
        FROM inventory i JOIN calendar_days c ON i.cal_dt = c.cal_dt
        WHERE i.store_key IS NOT NULL AND i.prod_key IS NOT NULL AND i.inventory_on_hand_qty IS NOT NULL)
    WHERE rn = 1
)
SELECT ws.yr_wk_num, ws.store_key, ws.prod_key,
       CAST(q AS DECIMAL(38,2)) AS total_sale_qty, CAST(a AS DECIMAL(38,2)) AS total_sale_amt,
       CAST(sign(a) * sign(q) * ((200 * abs(a * 100)::HUGEINT + abs(q * 100)::HUGEINT)
            // nullif(2 * abs(q * 100)::HUGEINT, 0)) / 100 AS DECIMAL(38,2)) AS avg_sale_price,
       CAST(cost AS DECIMAL(38,2)) AS cost_of_wk, cl.h AS eow_on_hand, cl.o AS eow_on_order,
       CAST(sign(cl.h) * sign(q) * ((200 * abs(cl.h * 100)::HUGEINT + abs(q * 100)::HUGEINT)
            // nullif(2 * abs(q * 100)::HUGEINT, 0)) / 100 AS DECIMAL(38,2)) AS eow_stock_supply
FROM ws LEFT JOIN cl ON cl.yr_wk_num = ws.yr_wk_num AND cl.store_key = ws.store_key AND cl.prod_key = ws.prod_key
