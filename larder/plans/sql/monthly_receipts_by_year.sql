-- Rows received per month of 2024.
SELECT CAST(month(date_received) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS total
FROM stock_loaded WHERE year(date_received) = 2024 GROUP BY 1 ORDER BY total DESC, month
