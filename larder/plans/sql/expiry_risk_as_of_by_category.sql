-- Rows per category expired, or expiring within 30 or 30 to 60 days of 2025-07-01.
SELECT category,
  CAST(count(*) FILTER (WHERE expiration_date < TIMESTAMP '2025-07-01') AS BIGINT) AS total_expired,
  CAST(count(*) FILTER (WHERE expiration_date >= TIMESTAMP '2025-07-01' AND expiration_date < TIMESTAMP '2025-07-31') AS BIGINT) AS total_expiring_30_days,
  CAST(count(*) FILTER (WHERE expiration_date >= TIMESTAMP '2025-07-31' AND expiration_date < TIMESTAMP '2025-08-30') AS BIGINT) AS total_expiring_60_days
FROM stock_loaded GROUP BY category
