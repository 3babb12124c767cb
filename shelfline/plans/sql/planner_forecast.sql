-- Planner quantities per version, target month and combo, gaps 1 to 3.
WITH l AS (SELECT target_month, version_month, qty, product_combo, max(loaded_at) AS loaded_at
           FROM planner_loads WHERE version_month >= DATE '2022-12-01' AND version_month <= DATE '2024-05-01'
           GROUP BY target_month, version_month, qty, product_combo),
g AS (SELECT version_month, target_month, product_combo, sum(qty) AS qty,
             CAST(12 * (year(target_month) - year(version_month)) + month(target_month) - month(version_month) + 1 AS INTEGER) AS gap
      FROM l GROUP BY ALL)
SELECT * FROM g WHERE gap BETWEEN 1 AND 3
