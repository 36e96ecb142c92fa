-- CSV records from the lines: each field matched as a comma and what follows, unquoted,
-- missing-value tokens as null, columns placed by each file's header; other field counts left out.
WITH heads AS (
  SELECT file_name, arg_min(line, line_no) AS line, min(line_no) AS first_no FROM stock_csv_lines GROUP BY file_name),
hdr AS (
  SELECT file_name, first_no, list_transform(regexp_extract_all(',' || CASE WHEN starts_with(line, chr(65279)) THEN line[2:] ELSE line END, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda h: CASE lower(CASE WHEN length(h) >= 2 AND h[1] = '"' AND h[-1] = '"' THEN replace(h[2:-2], '""', '"') ELSE h END) WHEN 'catagory' THEN 'category' WHEN 'status_' THEN 'status' WHEN 'warehouse_locations' THEN 'warehouse_location' ELSE lower(CASE WHEN length(h) >= 2 AND h[1] = '"' AND h[-1] = '"' THEN replace(h[2:-2], '""', '"') ELSE h END) END) AS names FROM heads),
body AS (
  SELECT l.file_name, l.line_no, h.names, regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM stock_csv_lines l JOIN hdr h ON h.file_name = l.file_name
  WHERE l.line_no <> h.first_no AND trim(l.line) <> ''),
recs AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
  CASE WHEN CASE WHEN length(fields[list_position(names, 'product_name')]) >= 2 AND fields[list_position(names, 'product_name')][1] = '"' AND fields[list_position(names, 'product_name')][-1] = '"' THEN replace(fields[list_position(names, 'product_name')][2:-2], '""', '"') ELSE fields[list_position(names, 'product_name')] END IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CASE WHEN length(fields[list_position(names, 'product_name')]) >= 2 AND fields[list_position(names, 'product_name')][1] = '"' AND fields[list_position(names, 'product_name')][-1] = '"' THEN replace(fields[list_position(names, 'product_name')][2:-2], '""', '"') ELSE fields[list_position(names, 'product_name')] END END AS product_name,
  CASE WHEN CASE WHEN length(fields[list_position(names, 'category')]) >= 2 AND fields[list_position(names, 'category')][1] = '"' AND fields[list_position(names, 'category')][-1] = '"' THEN replace(fields[list_position(names, 'category')][2:-2], '""', '"') ELSE fields[list_position(names, 'category')] END IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CASE WHEN length(fields[list_position(names, 'category')]) >= 2 AND fields[list_position(names, 'category')][1] = '"' AND fields[list_position(names, 'category')][-1] = '"' THEN replace(fields[list_position(names, 'category')][2:-2], '""', '"') ELSE fields[list_position(names, 'category')] END END AS category,
  CASE WHEN CASE WHEN length(fields[list_position(names, 'supplier_name')]) >= 2 AND fields[list_position(names, 'supplier_name')][1] = '"' AND fields[list_position(names, 'supplier_name')][-1] = '"' THEN replace(fields[list_position(names, 'supplier_name')][2:-2], '""', '"') ELSE fields[list_position(names, 'supplier_name')] END IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CASE WHEN length(fields[list_position(names, 'supplier_name')]) >= 2 AND fields[list_position(names, 'supplier_name')][1] = '"' AND fields[list_position(names, 'supplier_name')][-1] = '"' THEN replace(fields[list_position(names, 'supplier_name')][2:-2], '""', '"') ELSE fields[list_position(names, 'supplier_name')] END END AS supplier_name,
  CASE WHEN CASE WHEN length(fields[list_position(names, 'warehouse_location')]) >= 2 AND fields[list_position(names, 'warehouse_location')][1] = '"' AND fields[list_position(names, 'warehouse_location')][-1] = '"' THEN replace(fields[list_position(names, 'warehouse_location')][2:-2], '""', '"') ELSE fields[list_position(names, 'warehouse_location')] END IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CASE WHEN length(fields[list_position(names, 'warehouse_location')]) >= 2 AND fields[list_position(names, 'warehouse_location')][1] = '"' AND fields[list_position(names, 'warehouse_location')][-1] = '"' THEN replace(fields[list_position(names, 'warehouse_location')][2:-2], '""', '"') ELSE fields[list_position(names, 'warehouse_location')] END END AS warehouse_location,
  CASE WHEN CASE WHEN length(fields[list_position(names, 'status')]) >= 2 AND fields[list_position(names, 'status')][1] = '"' AND fields[list_position(names, 'status')][-1] = '"' THEN replace(fields[list_position(names, 'status')][2:-2], '""', '"') ELSE fields[list_position(names, 'status')] END IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CASE WHEN length(fields[list_position(names, 'status')]) >= 2 AND fields[list_position(names, 'status')][1] = '"' AND fields[list_position(names, 'status')][-1] = '"' THEN replace(fields[list_position(names, 'status')][2:-2], '""', '"') ELSE fields[list_position(names, 'status')] END END AS status,
  CASE WHEN CASE WHEN length(fields[list_position(names, 'product_id')]) >= 2 AND fields[list_position(names, 'product_id')][1] = '"' AND fields[list_position(names, 'product_id')][-1] = '"' THEN replace(fields[list_position(names, 'product_id')][2:-2], '""', '"') ELSE fields[list_position(names, 'product_id')] END IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CASE WHEN length(fields[list_position(names, 'product_id')]) >= 2 AND fields[list_position(names, 'product_id')][1] = '"' AND fields[list_position(names, 'product_id')][-1] = '"' THEN replace(fields[list_position(names, 'product_id')][2:-2], '""', '"') ELSE fields[list_position(names, 'product_id')] END END AS product_id,
  CASE WHEN CASE WHEN length(fields[list_position(names, 'supplier_id')]) >= 2 AND fields[list_position(names, 'supplier_id')][1] = '"' AND fields[list_position(names, 'supplier_id')][-1] = '"' THEN replace(fields[list_position(names, 'supplier_id')][2:-2], '""', '"') ELSE fields[list_position(names, 'supplier_id')] END IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CASE WHEN length(fields[list_position(names, 'supplier_id')]) >= 2 AND fields[list_position(names, 'supplier_id')][1] = '"' AND fields[list_position(names, 'supplier_id')][-1] = '"' THEN replace(fields[list_position(names, 'supplier_id')][2:-2], '""', '"') ELSE fields[list_position(names, 'supplier_id')] END END AS supplier_id,
  CASE WHEN CASE WHEN length(fields[list_position(names, 'date_received')]) >= 2 AND fields[list_position(names, 'date_received')][1] = '"' AND fields[list_position(names, 'date_received')][-1] = '"' THEN replace(fields[list_position(names, 'date_received')][2:-2], '""', '"') ELSE fields[list_position(names, 'date_received')] END IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CASE WHEN length(fields[list_position(names, 'date_received')]) >= 2 AND fields[list_position(names, 'date_received')][1] = '"' AND fields[list_position(names, 'date_received')][-1] = '"' THEN replace(fields[list_position(names, 'date_received')][2:-2], '""', '"') ELSE fields[list_position(names, 'date_received')] END END AS date_received,
  CASE WHEN CASE WHEN length(fields[list_position(names, 'last_order_date')]) >= 2 AND fields[list_position(names, 'last_order_date')][1] = '"' AND fields[list_position(names, 'last_order_date')][-1] = '"' THEN replace(fields[list_position(names, 'last_order_date')][2:-2], '""', '"') ELSE fields[list_position(names, 'last_order_date')] END IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CASE WHEN length(fields[list_position(names, 'last_order_date')]) >= 2 AND fields[list_position(names, 'last_order_date')][1] = '"' AND fields[list_position(names, 'last_order_date')][-1] = '"' THEN replace(fields[list_position(names, 'last_order_date')][2:-2], '""', '"') ELSE fields[list_position(names, 'last_order_date')] END END AS last_order_date,
  CASE WHEN CASE WHEN length(fields[list_position(names, 'expiration_date')]) >= 2 AND fields[list_position(names, 'expiration_date')][1] = '"' AND fields[list_position(names, 'expiration_date')][-1] = '"' THEN replace(fields[list_position(names, 'expiration_date')][2:-2], '""', '"') ELSE fields[list_position(names, 'expiration_date')] END IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CASE WHEN length(fields[list_position(names, 'expiration_date')]) >= 2 AND fields[list_position(names, 'expiration_date')][1] = '"' AND fields[list_position(names, 'expiration_date')][-1] = '"' THEN replace(fields[list_position(names, 'expiration_date')][2:-2], '""', '"') ELSE fields[list_position(names, 'expiration_date')] END END AS expiration_date
  FROM body WHERE len(fields) = 10 AND len(names) = 10)
SELECT file_name, line_no, product_name, category, supplier_name, warehouse_location, status, product_id, supplier_id, date_received, last_order_date, expiration_date FROM recs
