-- Rows per status value.
SELECT status, CAST(count(*) AS BIGINT) AS total
FROM stock_loaded GROUP BY status ORDER BY total, status
