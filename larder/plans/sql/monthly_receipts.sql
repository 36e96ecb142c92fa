-- Rows received per month number, all years pooled.
SELECT CAST(month(date_received) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS total
FROM stock_loaded WHERE date_received IS NOT NULL GROUP BY 1 ORDER BY total DESC, month
