-- Items last ordered strictly after expiry.
SELECT product_name, product_id FROM stock_loaded WHERE last_order_date > expiration_date
