WITH daily AS (
  SELECT store_key, trans_dt, COUNT(*) AS lines, COALESCE(SUM(sales_amt), 0) AS revenue
  FROM pos_sales WHERE store_key IS NOT NULL AND trans_dt IS NOT NULL GROUP BY ALL
), checked AS (
  SELECT store_key, cal_dt
  FROM (SELECT store_key, MIN(trans_dt) AS opened FROM daily GROUP BY store_key),
       (SELECT DISTINCT cal_dt FROM calendar_days)
  WHERE cal_dt >= opened + 56
), usual AS (
  SELECT c.store_key, c.cal_dt, MEDIAN(CAST(COALESCE(d.revenue, 0) AS DECIMAL(38, 3))) AS usual
  FROM checked c CROSS JOIN range(1, 9) w(back)
  LEFT JOIN daily d ON d.store_key = c.store_key AND d.trans_dt = c.cal_dt - CAST(7 * back AS INTEGER)
  GROUP BY ALL
), judged AS (
  SELECT u.cal_dt, u.store_key, COALESCE(d.lines, 0) AS lines, COALESCE(d.revenue, 0) AS revenue, usual,
    CASE WHEN d.lines IS NULL THEN 'missing' WHEN 2 * d.revenue < usual THEN 'low'
         WHEN d.revenue > 2 * usual THEN 'high' END AS alert
  FROM usual u LEFT JOIN daily d ON d.store_key = u.store_key AND d.trans_dt = u.cal_dt
  WHERE usual > 0
)
SELECT cal_dt, store_key, alert, lines, CAST(revenue AS DECIMAL(38, 2)) AS revenue, CAST(usual AS DOUBLE) AS usual
FROM judged WHERE alert IS NOT NULL
