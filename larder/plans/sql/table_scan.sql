-- Every row of the loaded table, unchanged.
SELECT product_name, category, supplier_name, warehouse_location, status, product_id,
       supplier_id, date_received, last_order_date, expiration_date
FROM stock_loaded
