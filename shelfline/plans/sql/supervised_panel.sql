-- Twelve lags and six future values per sku and origin month, complete rows only.
SELECT sku, origin, lag_1, lag_2, lag_3, lag_4, lag_5, lag_6, lag_7, lag_8, lag_9, lag_10, lag_11, lag_12, future_1, future_2, future_3, future_4, future_5, future_6
FROM (SELECT sku, month AS origin,
  CAST(lag(qty, 1) OVER w AS DOUBLE) AS lag_1,
  CAST(lag(qty, 2) OVER w AS DOUBLE) AS lag_2,
  CAST(lag(qty, 3) OVER w AS DOUBLE) AS lag_3,
  CAST(lag(qty, 4) OVER w AS DOUBLE) AS lag_4,
  CAST(lag(qty, 5) OVER w AS DOUBLE) AS lag_5,
  CAST(lag(qty, 6) OVER w AS DOUBLE) AS lag_6,
  CAST(lag(qty, 7) OVER w AS DOUBLE) AS lag_7,
  CAST(lag(qty, 8) OVER w AS DOUBLE) AS lag_8,
  CAST(lag(qty, 9) OVER w AS DOUBLE) AS lag_9,
  CAST(lag(qty, 10) OVER w AS DOUBLE) AS lag_10,
  CAST(lag(qty, 11) OVER w AS DOUBLE) AS lag_11,
  CAST(lag(qty, 12) OVER w AS DOUBLE) AS lag_12,
  CAST(lead(qty, 0) OVER w AS DOUBLE) AS future_1,
  CAST(lead(qty, 1) OVER w AS DOUBLE) AS future_2,
  CAST(lead(qty, 2) OVER w AS DOUBLE) AS future_3,
  CAST(lead(qty, 3) OVER w AS DOUBLE) AS future_4,
  CAST(lead(qty, 4) OVER w AS DOUBLE) AS future_5,
  CAST(lead(qty, 5) OVER w AS DOUBLE) AS future_6,
  row_number() OVER w AS pos, count(*) OVER (PARTITION BY sku) AS n
  FROM {{monthly_sales_panel}} t
  WINDOW w AS (PARTITION BY sku ORDER BY month))
WHERE pos > 12 AND pos <= n - 5
