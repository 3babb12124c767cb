-- Net store sales per store and sku for June 2024.
WITH p AS (SELECT DISTINCT * FROM pos_lines WHERE sale_date >= DATE '2024-06-01' AND sale_date < DATE '2024-07-01'
                                               AND sale_type IN ('01', '02', '05')),
g AS (SELECT store_code, sku,
        coalesce(sum(qty) FILTER (WHERE sale_type = '01'), 0) AS sq,
        coalesce(sum(abs(qty)) FILTER (WHERE sale_type = '02'), 0) AS rq,
        coalesce(sum(qty) FILTER (WHERE sale_type = '05'), 0) AS gq,
        coalesce(sum(amount) FILTER (WHERE sale_type = '01'), 0) AS sa,
        coalesce(sum(abs(amount)) FILTER (WHERE sale_type = '02'), 0) AS ra
      FROM p GROUP BY store_code, sku)
SELECT store_code, sku, CAST(sq AS DECIMAL(38,3)) AS sold_qty, CAST(rq AS DECIMAL(38,3)) AS returned_qty,
       CAST(gq AS DECIMAL(38,3)) AS gift_qty, CAST(sq - rq + gq AS DECIMAL(38,3)) AS net_qty,
       CAST(sa - ra AS DECIMAL(38,3)) AS net_amount
FROM g
