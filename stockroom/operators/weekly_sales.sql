-- Weekly units, revenue, average price and cost per week, store and product
-- (DuckDB dialect).  Null store or product keys form their own groups.
SELECT c.yr_wk_num, s.store_key, s.prod_key,
       CAST(sum(s.sales_qty) AS DECIMAL(38,2)) AS total_sale_qty,
       CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS total_sale_amt,
       CAST(sign(sum(s.sales_amt)) * sign(sum(s.sales_qty))
            * ((200 * abs(sum(s.sales_amt) * 100)::HUGEINT + abs(sum(s.sales_qty) * 100)::HUGEINT)
               // nullif(2 * abs(sum(s.sales_qty) * 100)::HUGEINT, 0)) / 100 AS DECIMAL(38,2)) AS avg_sale_price,
       CAST(sum(s.sales_cost) AS DECIMAL(38,2)) AS cost_of_wk
FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
GROUP BY c.yr_wk_num, s.store_key, s.prod_key
