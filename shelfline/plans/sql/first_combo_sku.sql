-- Lead sku and member count of each planning combo.
SELECT product_combo, trim(split_part(product_combo, '/', 1)) AS first_sku,
       CAST(len(list_filter(string_split(product_combo, '/'), lambda x: trim(x) <> '')) AS INTEGER) AS n_skus
FROM (SELECT DISTINCT product_combo FROM planner_loads)
