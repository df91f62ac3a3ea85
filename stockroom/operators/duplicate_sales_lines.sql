-- Sales lines present more than once (DuckDB dialect).
SELECT *, count(*) AS copies FROM pos_sales GROUP BY ALL HAVING count(*) > 1
