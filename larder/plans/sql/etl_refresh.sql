-- The table after a refresh that fails, leaving it empty, when any cleaned row breaks the contract.
{{cleaned_export}}
SELECT product_name, category, supplier_name, warehouse_location, status, product_id, supplier_id, date_received, last_order_date, expiration_date FROM clean
WHERE NOT EXISTS (SELECT 1 FROM clean WHERE (product_name IS NULL) OR (coalesce(length(rtrim(product_name)) > 50, false)) OR (category IS NULL) OR (coalesce(length(rtrim(category)) > 50, false)) OR (supplier_name IS NULL) OR (coalesce(length(rtrim(supplier_name)) > 50, false)) OR (warehouse_location IS NULL) OR (coalesce(length(rtrim(warehouse_location)) > 50, false)) OR (status IS NULL) OR (coalesce(length(rtrim(status)) > 20, false)) OR (product_id IS NULL) OR (coalesce(length(rtrim(product_id)) > 30, false)) OR (supplier_id IS NULL) OR (coalesce(length(rtrim(supplier_id)) > 30, false)) OR (date_received IS NULL) OR (last_order_date IS NULL) OR (expiration_date IS NULL))
