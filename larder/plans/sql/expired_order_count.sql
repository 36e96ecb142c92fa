-- Rows last ordered strictly after expiry.
SELECT CAST(count(*) FILTER (WHERE last_order_date > expiration_date) AS BIGINT) AS total FROM stock_loaded
