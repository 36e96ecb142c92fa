-- Rows per category.
SELECT category, CAST(count(*) AS BIGINT) AS total
FROM stock_loaded GROUP BY category ORDER BY total, category
