-- What became of the raw rows of each export file: each is dropped, repeated, quarantined or loaded.
{{cleaned_export}},
bad AS (SELECT row_no FROM clean WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE
  (l.product_name, l.category, l.supplier_name, l.warehouse_location, l.status, l.product_id, l.supplier_id, l.date_received, l.last_order_date, l.expiration_date)
  = (clean.product_name, clean.category, clean.supplier_name, clean.warehouse_location, clean.status, clean.product_id, clean.supplier_id, clean.date_received, clean.last_order_date, clean.expiration_date)))
SELECT r.file_name,
  count(*) AS rows_read,
  count(*) FILTER (WHERE r.row_no NOT IN (SELECT row_no FROM kept)) AS rows_dropped,
  count(*) FILTER (WHERE r.row_no IN (SELECT row_no FROM kept) AND r.row_no NOT IN (SELECT row_no FROM clean)) AS rows_repeated,
  count(*) FILTER (WHERE r.row_no IN (SELECT row_no FROM bad)) AS rows_quarantined,
  count(*) FILTER (WHERE r.row_no IN (SELECT row_no FROM clean) AND r.row_no NOT IN (SELECT row_no FROM bad)) AS rows_loaded
FROM stock_raw r GROUP BY r.file_name
