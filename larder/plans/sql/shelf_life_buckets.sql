-- Every row with whole days from receipt to expiry and its shelf-life label.
SELECT *,
  CAST(date_sub('day', date_received, expiration_date) AS INTEGER) AS shelf_life_days,
  CASE WHEN expiration_date >= date_received AND expiration_date < date_received + INTERVAL 30 DAY THEN '30 days'
       WHEN expiration_date >= date_received + INTERVAL 30 DAY AND expiration_date < date_received + INTERVAL 60 DAY THEN '30 - 60 days'
       ELSE '> 60 days' END AS expiry_label
FROM stock_loaded
