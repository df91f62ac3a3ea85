-- Four-week moving average of weekly revenue per store and product (DuckDB dialect).
WITH wk AS (
    SELECT yr_wk_num, row_number() OVER (ORDER BY yr_wk_num) - 1 AS i
    FROM (SELECT DISTINCT yr_wk_num FROM calendar_days WHERE yr_wk_num IS NOT NULL)
), ws AS (
    SELECT c.yr_wk_num, s.store_key, s.prod_key, CAST(sum(s.sales_amt) AS DECIMAL(38,2)) AS revenue
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt
    WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL AND c.yr_wk_num IS NOT NULL GROUP BY 1, 2, 3
), x AS (SELECT ws.*, wk.i FROM ws JOIN wk USING (yr_wk_num))
SELECT a.yr_wk_num, a.store_key, a.prod_key, a.revenue,
       (SELECT CAST(sum(coalesce(b.revenue, 0)) AS DOUBLE) FROM x b
        WHERE b.store_key = a.store_key AND b.prod_key = a.prod_key AND b.i BETWEEN a.i - 3 AND a.i) / least(a.i + 1, 4) AS ma4
FROM x a
