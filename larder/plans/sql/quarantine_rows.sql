-- One row per cleaned export row and contract check it breaks.
{{cleaned_export}}
SELECT row_no, 'product_name' AS column_name, 'not_null' AS rule FROM clean WHERE product_name IS NULL
UNION ALL SELECT row_no, 'product_name' AS column_name, 'max_length' AS rule FROM clean WHERE coalesce(length(rtrim(product_name)) > 50, false)
UNION ALL SELECT row_no, 'category' AS column_name, 'not_null' AS rule FROM clean WHERE category IS NULL
UNION ALL SELECT row_no, 'category' AS column_name, 'max_length' AS rule FROM clean WHERE coalesce(length(rtrim(category)) > 50, false)
UNION ALL SELECT row_no, 'supplier_name' AS column_name, 'not_null' AS rule FROM clean WHERE supplier_name IS NULL
UNION ALL SELECT row_no, 'supplier_name' AS column_name, 'max_length' AS rule FROM clean WHERE coalesce(length(rtrim(supplier_name)) > 50, false)
UNION ALL SELECT row_no, 'warehouse_location' AS column_name, 'not_null' AS rule FROM clean WHERE warehouse_location IS NULL
UNION ALL SELECT row_no, 'warehouse_location' AS column_name, 'max_length' AS rule FROM clean WHERE coalesce(length(rtrim(warehouse_location)) > 50, false)
UNION ALL SELECT row_no, 'status' AS column_name, 'not_null' AS rule FROM clean WHERE status IS NULL
UNION ALL SELECT row_no, 'status' AS column_name, 'max_length' AS rule FROM clean WHERE coalesce(length(rtrim(status)) > 20, false)
UNION ALL SELECT row_no, 'product_id' AS column_name, 'not_null' AS rule FROM clean WHERE product_id IS NULL
UNION ALL SELECT row_no, 'product_id' AS column_name, 'max_length' AS rule FROM clean WHERE coalesce(length(rtrim(product_id)) > 30, false)
UNION ALL SELECT row_no, 'supplier_id' AS column_name, 'not_null' AS rule FROM clean WHERE supplier_id IS NULL
UNION ALL SELECT row_no, 'supplier_id' AS column_name, 'max_length' AS rule FROM clean WHERE coalesce(length(rtrim(supplier_id)) > 30, false)
UNION ALL SELECT row_no, 'date_received' AS column_name, 'not_null' AS rule FROM clean WHERE date_received IS NULL
UNION ALL SELECT row_no, 'last_order_date' AS column_name, 'not_null' AS rule FROM clean WHERE last_order_date IS NULL
UNION ALL SELECT row_no, 'expiration_date' AS column_name, 'not_null' AS rule FROM clean WHERE expiration_date IS NULL
