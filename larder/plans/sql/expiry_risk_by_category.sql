-- Rows per category in the two short shelf-life buckets.
SELECT category,
  CAST(count(*) FILTER (WHERE expiration_date >= date_received AND expiration_date < date_received + INTERVAL 30 DAY) AS BIGINT) AS total_expiring_30_days,
  CAST(count(*) FILTER (WHERE expiration_date >= date_received + INTERVAL 30 DAY AND expiration_date < date_received + INTERVAL 60 DAY) AS BIGINT) AS total_expiring_60_days
FROM stock_loaded GROUP BY category
