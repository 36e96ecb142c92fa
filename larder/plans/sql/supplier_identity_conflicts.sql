WITH pairs AS (SELECT supplier_id, supplier_name, count(*) AS total FROM stock_loaded GROUP BY ALL)
SELECT 'id_with_names' AS conflict, * FROM pairs
WHERE supplier_id IN (SELECT supplier_id FROM pairs GROUP BY 1 HAVING count(DISTINCT supplier_name) > 1)
UNION ALL
SELECT 'name_with_ids', * FROM pairs
WHERE supplier_name IN (SELECT supplier_name FROM pairs GROUP BY 1 HAVING count(DISTINCT supplier_id) > 1)
