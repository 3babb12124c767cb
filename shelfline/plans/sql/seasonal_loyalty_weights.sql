-- Years of 2022-2023 with a purchase in May to October, and the loyalty weight.
WITH y AS (
  SELECT phone, count(DISTINCT year(order_date)) AS years FROM {{member_order_lines}} t
  WHERE year(order_date) >= 2022 AND year(order_date) < 2024 AND month(order_date) BETWEEN 5 AND 10
  GROUP BY phone)
SELECT phone, years,
       CASE years WHEN 1 THEN 0.0 WHEN 2 THEN 0.1 WHEN 3 THEN 0.2 WHEN 4 THEN 0.3 WHEN 5 THEN 0.4 END AS weight
FROM y
