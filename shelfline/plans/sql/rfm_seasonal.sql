-- RFM per phone and quarter, pooled across years, all four quarters per phone.
WITH o AS (SELECT *, quarter(order_date) AS quarter FROM {{member_order_lines}} t
           WHERE order_date >= DATE '2021-01-01' AND order_date < DATE '2024-07-01'),
g AS (
  SELECT phone, quarter, count(DISTINCT order_date) AS frequency, min(order_date) AS f, max(order_date) AS l,
         count(*) AS n, sum(amount) AS ps, sum(quantity) AS qs,
         count(*) FILTER (WHERE channel = 'store') AS store_lines,
         count(*) FILTER (WHERE channel = 'web') AS web_lines
  FROM o GROUP BY phone, quarter),
grid AS (SELECT DISTINCT phone, q.quarter FROM o, (SELECT unnest([1, 2, 3, 4]) AS quarter) q)
SELECT grid.phone, grid.quarter, coalesce(frequency, 0) AS frequency,
       coalesce(CAST(date_diff('day', l, DATE '2024-07-01') AS INTEGER), 0) AS recency,
       coalesce(CAST(date_diff('day', f, DATE '2024-07-01') AS INTEGER), 0) AS "T",
       coalesce(CAST(date_diff('day', f, l) AS INTEGER), 0) AS span,
       coalesce(CAST(ps AS DECIMAL(28,3)), 0) AS price_sum, coalesce(CAST(ps AS DOUBLE) / n, 0) AS price_mean,
       coalesce(CAST(qs AS DECIMAL(28,3)), 0) AS quantity_sum, coalesce(CAST(qs AS DOUBLE) / n, 0) AS quantity_mean,
       coalesce(CASE WHEN frequency > 1 THEN date_diff('day', f, l) / (frequency - 1) ELSE 0.0 END, 0) AS repurchase_period_mean,
       coalesce(store_lines, 0) AS store_lines, coalesce(web_lines, 0) AS web_lines, l AS last_date,
       DATE '2024-07-01' AS assess_date
FROM grid LEFT JOIN g ON g.phone = grid.phone AND g.quarter = grid.quarter
