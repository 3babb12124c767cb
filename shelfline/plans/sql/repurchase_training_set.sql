-- RFM at a cutoff 120 days before the latest purchase, with a repurchase label.
WITH r AS (SELECT * FROM {{repeat_buyer_lines}} t
           WHERE order_date >= DATE '2021-01-01' AND order_date < DATE '2024-07-01'),
c AS (SELECT max(order_date) - INTERVAL 120 DAY AS cutoff FROM r),
b AS (SELECT r.* FROM r, c WHERE r.order_date <= c.cutoff),
g AS (
  SELECT phone, count(DISTINCT order_date) AS frequency, min(order_date) AS f, max(order_date) AS l,
         count(*) AS n, sum(amount) AS ps,
         count(*) FILTER (WHERE channel = 'store') AS store_lines,
         count(*) FILTER (WHERE channel = 'web') AS web_lines
  FROM b GROUP BY phone)
SELECT g.phone, frequency,
       CAST(date_diff('day', l, DATE '2024-07-01') AS INTEGER) AS recency,
       CAST(date_diff('day', f, DATE '2024-07-01') AS INTEGER) AS "T",
       CAST(date_diff('day', f, l) AS INTEGER) AS span,
       CAST(ps AS DECIMAL(28,3)) AS price_sum, CAST(ps AS DOUBLE) / n AS price_mean,
       CASE WHEN frequency > 1 THEN date_diff('day', f, l) / (frequency - 1) ELSE 0.0 END AS repurchase_period_mean,
       store_lines, web_lines, CAST(c.cutoff AS DATE) AS cutoff,
       CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.phone = g.phone AND r.order_date > c.cutoff) THEN 1 ELSE 0 END AS label
FROM g, c
