-- Quarterly revenue rolled up region, market and submarket (DuckDB dialect).
WITH geo AS (
    SELECT store_key, region, market_name, submarket_name FROM (
        SELECT store_key, upper(trim(region)) AS region, market_name, submarket_name,
               row_number() OVER (PARTITION BY store_key ORDER BY upper(trim(region)) NULLS LAST,
                                  market_name NULLS LAST, submarket_name NULLS LAST) AS rn
        FROM stores WHERE store_key IS NOT NULL) WHERE rn = 1
), l AS (
    SELECT c.yr_qtr_num, g.region, g.market_name, g.submarket_name, s.sales_amt
    FROM pos_sales s JOIN calendar_days c ON s.trans_dt = c.cal_dt LEFT JOIN geo g ON g.store_key = s.store_key
)
SELECT yr_qtr_num, CAST(3 - grouping(region) - grouping(market_name) - grouping(submarket_name) AS INTEGER) AS level,
       region, market_name, submarket_name, CAST(sum(sales_amt) AS DECIMAL(38,2)) AS total_sale_amt, count(*) AS lines
FROM l GROUP BY GROUPING SETS ((yr_qtr_num, region, market_name, submarket_name), (yr_qtr_num, region, market_name),
                               (yr_qtr_num, region), (yr_qtr_num))
