-- Discontinued rows per warehouse, zeros included.
SELECT warehouse_location, CAST(count(*) FILTER (WHERE status = 'Discontinued') AS BIGINT) AS total
FROM stock_loaded GROUP BY warehouse_location ORDER BY total DESC, warehouse_location
