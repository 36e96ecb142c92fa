-- The raw export cleaned: null policy, drop, mode fill, dedupe, date parsing, renaming.
{{cleaned_export}}
SELECT row_no, product_name, category, supplier_name, warehouse_location, status, product_id, supplier_id, date_received, last_order_date, expiration_date FROM clean
