-- Share of each supplier's rows that are backordered, rounded half up in integers.
WITH s AS (SELECT supplier_name, CAST(count(*) AS BIGINT) AS total_supply,
                  CAST(count(*) FILTER (WHERE status = 'Backordered') AS BIGINT) AS total_backordered
           FROM stock_loaded GROUP BY supplier_name)
SELECT *, ((20000 * total_backordered + total_supply) // (2 * total_supply)) / 100.0 AS backorder_pct
FROM s ORDER BY backorder_pct DESC, supplier_name
