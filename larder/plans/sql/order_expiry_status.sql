-- Every row labelled by whether its last order came before, on or after expiry.
SELECT *,
  CAST(date_sub('day', expiration_date, last_order_date) AS INTEGER) AS days_after_expiration,
  CASE WHEN last_order_date < expiration_date THEN 'Order Before Expiration'
       WHEN last_order_date > expiration_date THEN 'Order after Expiration'
       ELSE 'order on Expiration Date' END AS order_expiration_status
FROM stock_loaded
