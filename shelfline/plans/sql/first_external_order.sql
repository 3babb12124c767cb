-- Lowest external order number per web order, NULL first.
WITH l AS (SELECT DISTINCT order_no, order_type, line_no, external_order_no FROM web_order_lines)
SELECT order_no, order_type,
       CASE WHEN bool_or(external_order_no IS NULL) THEN NULL ELSE min(external_order_no) END AS external_order_no,
       count(*) AS n_lines
FROM l GROUP BY order_no, order_type
