-- Sales without exact repeated lines (DuckDB dialect).
SELECT DISTINCT * FROM pos_sales
