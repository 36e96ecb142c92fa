-- Suppliers whose every row is backordered.
SELECT supplier_name, CAST(count(*) AS BIGINT) AS total_supply,
       CAST(count(*) FILTER (WHERE status = 'Backordered') AS BIGINT) AS total_backordered,
       100.0 AS backorder_pct
FROM stock_loaded GROUP BY supplier_name
HAVING count(*) = count(*) FILTER (WHERE status = 'Backordered')
