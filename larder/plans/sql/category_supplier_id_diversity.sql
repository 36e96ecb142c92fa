-- Distinct supplier ids per category.
SELECT category, CAST(count(DISTINCT supplier_id) AS BIGINT) AS total
FROM stock_loaded GROUP BY category ORDER BY total DESC, category
