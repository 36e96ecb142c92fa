-- The table after appending the loaded rows to an absent table: the same rows.
SELECT product_name, category, supplier_name, warehouse_location, status, product_id, supplier_id, date_received, last_order_date, expiration_date FROM stock_loaded
