-- Every sales line with the rules it breaks (DuckDB dialect).
SELECT s.*, list_filter([
    CASE WHEN s.trans_id IS NULL OR s.store_key IS NULL OR s.prod_key IS NULL OR s.trans_dt IS NULL THEN 'null_key' END,
    CASE WHEN s.trans_dt IS NOT NULL AND s.trans_dt NOT IN (SELECT cal_dt FROM calendar_days) THEN 'off_calendar' END,
    CASE WHEN s.store_key IS NOT NULL AND s.store_key NOT IN (SELECT store_key FROM stores WHERE store_key IS NOT NULL) THEN 'unknown_store' END,
    CASE WHEN s.prod_key IS NOT NULL AND s.prod_key NOT IN (SELECT prod_key FROM products WHERE prod_key IS NOT NULL) THEN 'unknown_product' END,
    CASE WHEN s.sales_qty IS NULL OR s.sales_amt IS NULL THEN 'null_measure' END,
    CASE WHEN s.sales_qty = 0 THEN 'zero_qty' END], lambda x: x IS NOT NULL) AS reasons
FROM pos_sales s
