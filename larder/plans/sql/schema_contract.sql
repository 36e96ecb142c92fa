-- Violations of each table-contract check among the cleaned export rows.
{{cleaned_export}}
SELECT column_name, rule, violations FROM (SELECT 0 AS pos, 'product_name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 1 AS pos, 'product_name' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE coalesce(length(rtrim(product_name)) > 50, false)) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 2 AS pos, 'category' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 3 AS pos, 'category' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE coalesce(length(rtrim(category)) > 50, false)) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 4 AS pos, 'supplier_name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE supplier_name IS NULL) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 5 AS pos, 'supplier_name' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE coalesce(length(rtrim(supplier_name)) > 50, false)) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 6 AS pos, 'warehouse_location' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE warehouse_location IS NULL) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 7 AS pos, 'warehouse_location' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE coalesce(length(rtrim(warehouse_location)) > 50, false)) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 8 AS pos, 'status' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 9 AS pos, 'status' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE coalesce(length(rtrim(status)) > 20, false)) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 10 AS pos, 'product_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 11 AS pos, 'product_id' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE coalesce(length(rtrim(product_id)) > 30, false)) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 12 AS pos, 'supplier_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 13 AS pos, 'supplier_id' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE coalesce(length(rtrim(supplier_id)) > 30, false)) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 14 AS pos, 'date_received' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE date_received IS NULL) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 15 AS pos, 'last_order_date' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE last_order_date IS NULL) AS BIGINT) AS violations FROM clean
UNION ALL SELECT 16 AS pos, 'expiration_date' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE expiration_date IS NULL) AS BIGINT) AS violations FROM clean) ORDER BY pos
