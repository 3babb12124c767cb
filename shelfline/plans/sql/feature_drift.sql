-- Kolmogorov-Smirnov statistic per supervised feature, origins before vs from 2023-07.
WITH s AS (SELECT * FROM {{supervised_panel}} t),
l AS (UNPIVOT (SELECT CASE WHEN origin < DATE '2023-07-01' THEN 'b' ELSE 'c' END AS side, * EXCLUDE (sku, origin) FROM s)
      ON COLUMNS(* EXCLUDE (side)) INTO NAME feature VALUE value),
n AS (SELECT count(*) FILTER (WHERE origin < DATE '2023-07-01') AS nb, count(*) FILTER (WHERE origin >= DATE '2023-07-01') AS nc FROM s),
c AS (SELECT feature, value, count(*) FILTER (WHERE side = 'b') AS b, count(*) FILTER (WHERE side = 'c') AS c FROM l GROUP BY ALL),
e AS (SELECT feature, sum(b) OVER w AS cb, sum(c) OVER w AS cc FROM c
      WINDOW w AS (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT feature, max(abs(cb / n.nb - cc / n.nc)) AS ks FROM e, n WHERE n.nb > 0 AND n.nc > 0 GROUP BY feature)
SELECT f.feature, n.nb AS n_baseline, n.nc AS n_current, k.ks, k.ks > 0.1 AS drifted
FROM (SELECT DISTINCT feature FROM l) f CROSS JOIN n LEFT JOIN k ON k.feature = f.feature
