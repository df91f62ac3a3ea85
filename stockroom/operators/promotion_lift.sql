-- Promotion lift of daily units per product (DuckDB dialect).
WITH d AS (
    SELECT cal_dt, store_key, prod_key, coalesce(bool_or(promotion_flg), false) AS anyp,
           count(*) FILTER (WHERE promotion_flg IS NULL) AS nulls
    FROM inventory WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY 1, 2, 3
), u AS (
    SELECT trans_dt AS cal_dt, store_key, prod_key, sum(sales_qty) AS u FROM pos_sales GROUP BY 1, 2, 3
), j AS (
    SELECT d.*, coalesce(u.u, 0) AS u FROM d LEFT JOIN u USING (cal_dt, store_key, prod_key)
), p AS (
    SELECT prod_key, count(*) FILTER (WHERE anyp) AS promo_days,
           count(*) FILTER (WHERE NOT anyp AND nulls = 0) AS normal_days,
           CAST(sum(u) FILTER (WHERE anyp) AS DOUBLE) / nullif(count(*) FILTER (WHERE anyp), 0) AS promo_units_per_day,
           CAST(sum(u) FILTER (WHERE NOT anyp AND nulls = 0) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE NOT anyp AND nulls = 0), 0) AS normal_units_per_day
    FROM j GROUP BY 1
)
SELECT *, promo_units_per_day / nullif(normal_units_per_day, 0) - 1 AS lift FROM p
