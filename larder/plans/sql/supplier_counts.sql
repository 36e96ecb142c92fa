-- Rows per supplier name.
SELECT supplier_name, CAST(count(*) AS BIGINT) AS total
FROM stock_loaded GROUP BY supplier_name ORDER BY total, supplier_name
