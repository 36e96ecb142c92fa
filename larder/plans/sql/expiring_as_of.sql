-- Every row labelled by time left until expiry on 2025-07-01.
SELECT *,
  CAST(date_sub('day', TIMESTAMP '2025-07-01 00:00:00', expiration_date) AS INTEGER) AS days_remaining,
  CASE WHEN expiration_date < TIMESTAMP '2025-07-01 00:00:00' THEN 'expired'
       WHEN expiration_date < TIMESTAMP '2025-07-01 00:00:00' + INTERVAL 30 DAY THEN '30 days'
       WHEN expiration_date < TIMESTAMP '2025-07-01 00:00:00' + INTERVAL 60 DAY THEN '30 - 60 days'
       ELSE '> 60 days' END AS expiry_label
FROM stock_loaded
