-- Distinct supplier names per category.
SELECT category, CAST(count(DISTINCT supplier_name) AS BIGINT) AS total
FROM stock_loaded GROUP BY category ORDER BY total DESC, category
