-- One row per warehouse: rows, discontinued, short shelf life and orders after expiry.
SELECT warehouse_location, CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE status = 'Discontinued') AS BIGINT) AS total_discontinued,
  CAST(count(*) FILTER (WHERE expiration_date >= date_received AND expiration_date < date_received + INTERVAL 30 DAY) AS BIGINT) AS total_expiring_30_days,
  CAST(count(*) FILTER (WHERE expiration_date >= date_received + INTERVAL 30 DAY AND expiration_date < date_received + INTERVAL 60 DAY) AS BIGINT) AS total_expiring_60_days,
  CAST(count(*) FILTER (WHERE last_order_date > expiration_date) AS BIGINT) AS expired_orders
FROM stock_loaded GROUP BY warehouse_location
