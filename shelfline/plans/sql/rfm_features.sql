-- RFM per phone over order lines dated in [2021-01-01, 2024-07-01).
WITH o AS (SELECT * FROM {{member_order_lines}} t
           WHERE order_date >= DATE '2021-01-01' AND order_date < DATE '2024-07-01'),
g AS (
  SELECT phone, count(DISTINCT order_date) AS frequency, min(order_date) AS f, max(order_date) AS l,
         count(*) AS n, sum(amount) AS ps, sum(quantity) AS qs,
         count(*) FILTER (WHERE channel = 'store') AS store_lines,
         count(*) FILTER (WHERE channel = 'web') AS web_lines
  FROM o GROUP BY phone)
SELECT phone, frequency,
       CAST(date_diff('day', l, DATE '2024-07-01') AS INTEGER) AS recency,
       CAST(date_diff('day', f, DATE '2024-07-01') AS INTEGER) AS "T",
       CAST(date_diff('day', f, l) AS INTEGER) AS span,
       CAST(ps AS DECIMAL(28,3)) AS price_sum, CAST(ps AS DOUBLE) / n AS price_mean,
       CAST(qs AS DECIMAL(28,3)) AS quantity_sum, CAST(qs AS DOUBLE) / n AS quantity_mean,
       CASE WHEN frequency > 1 THEN date_diff('day', f, l) / (frequency - 1) ELSE 0.0 END AS repurchase_period_mean,
       store_lines, web_lines, l AS last_date, DATE '2024-07-01' AS assess_date
FROM g
