-- The table after a refresh from the CSV lines: records as in csv_scan, cleaned with
-- (file_name, line_no) as file order, and only rows meeting the table contract loaded.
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
  FROM body WHERE len(fields) = 10 AND len(names) = 10),
k AS (SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE product_name IS NULL) AS n_product_name,
  count(*) FILTER (WHERE category IS NULL) AS n_category,
  count(*) FILTER (WHERE supplier_name IS NULL) AS n_supplier_name,
  count(*) FILTER (WHERE warehouse_location IS NULL) AS n_warehouse_location,
  count(*) FILTER (WHERE status IS NULL) AS n_status,
  count(*) FILTER (WHERE product_id IS NULL) AS n_product_id,
  count(*) FILTER (WHERE supplier_id IS NULL) AS n_supplier_id,
  count(*) FILTER (WHERE date_received IS NULL) AS n_date_received,
  count(*) FILTER (WHERE last_order_date IS NULL) AS n_last_order_date,
  count(*) FILTER (WHERE expiration_date IS NULL) AS n_expiration_date
  FROM recs),
f AS (SELECT
  n_product_name > 0 AND n_product_name * 100 < 5 * n_rows AS d_product_name, n_product_name * 100 > 5 * n_rows AS i_product_name,
  n_category > 0 AND n_category * 100 < 5 * n_rows AS d_category, n_category * 100 > 5 * n_rows AS i_category,
  n_supplier_name > 0 AND n_supplier_name * 100 < 5 * n_rows AS d_supplier_name, n_supplier_name * 100 > 5 * n_rows AS i_supplier_name,
  n_warehouse_location > 0 AND n_warehouse_location * 100 < 5 * n_rows AS d_warehouse_location, n_warehouse_location * 100 > 5 * n_rows AS i_warehouse_location,
  n_status > 0 AND n_status * 100 < 5 * n_rows AS d_status, n_status * 100 > 5 * n_rows AS i_status,
  n_product_id > 0 AND n_product_id * 100 < 5 * n_rows AS d_product_id, n_product_id * 100 > 5 * n_rows AS i_product_id,
  n_supplier_id > 0 AND n_supplier_id * 100 < 5 * n_rows AS d_supplier_id, n_supplier_id * 100 > 5 * n_rows AS i_supplier_id,
  n_date_received > 0 AND n_date_received * 100 < 5 * n_rows AS d_date_received, n_date_received * 100 > 5 * n_rows AS i_date_received,
  n_last_order_date > 0 AND n_last_order_date * 100 < 5 * n_rows AS d_last_order_date, n_last_order_date * 100 > 5 * n_rows AS i_last_order_date,
  n_expiration_date > 0 AND n_expiration_date * 100 < 5 * n_rows AS d_expiration_date, n_expiration_date * 100 > 5 * n_rows AS i_expiration_date
  FROM k),
kept AS (SELECT r.* FROM recs r, f WHERE NOT (f.d_product_name AND r.product_name IS NULL)
  AND NOT (f.d_category AND r.category IS NULL)
  AND NOT (f.d_supplier_name AND r.supplier_name IS NULL)
  AND NOT (f.d_warehouse_location AND r.warehouse_location IS NULL)
  AND NOT (f.d_status AND r.status IS NULL)
  AND NOT (f.d_product_id AND r.product_id IS NULL)
  AND NOT (f.d_supplier_id AND r.supplier_id IS NULL)
  AND NOT (f.d_date_received AND r.date_received IS NULL)
  AND NOT (f.d_last_order_date AND r.last_order_date IS NULL)
  AND NOT (f.d_expiration_date AND r.expiration_date IS NULL)),
m AS (SELECT (SELECT v FROM (SELECT product_name AS v, count(*) AS n FROM kept WHERE product_name IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m_product_name, (SELECT v FROM (SELECT category AS v, count(*) AS n FROM kept WHERE category IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m_category, (SELECT v FROM (SELECT supplier_name AS v, count(*) AS n FROM kept WHERE supplier_name IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m_supplier_name, (SELECT v FROM (SELECT warehouse_location AS v, count(*) AS n FROM kept WHERE warehouse_location IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m_warehouse_location, (SELECT v FROM (SELECT status AS v, count(*) AS n FROM kept WHERE status IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m_status, (SELECT v FROM (SELECT product_id AS v, count(*) AS n FROM kept WHERE product_id IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m_product_id, (SELECT v FROM (SELECT supplier_id AS v, count(*) AS n FROM kept WHERE supplier_id IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m_supplier_id, (SELECT v FROM (SELECT date_received AS v, count(*) AS n FROM kept WHERE date_received IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m_date_received, (SELECT v FROM (SELECT last_order_date AS v, count(*) AS n FROM kept WHERE last_order_date IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m_last_order_date, (SELECT v FROM (SELECT expiration_date AS v, count(*) AS n FROM kept WHERE expiration_date IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m_expiration_date),
filled AS (SELECT kept.file_name, kept.line_no, CASE WHEN f.i_product_name THEN coalesce(kept.product_name, m.m_product_name) ELSE kept.product_name END AS product_name, CASE WHEN f.i_category THEN coalesce(kept.category, m.m_category) ELSE kept.category END AS category, CASE WHEN f.i_supplier_name THEN coalesce(kept.supplier_name, m.m_supplier_name) ELSE kept.supplier_name END AS supplier_name, CASE WHEN f.i_warehouse_location THEN coalesce(kept.warehouse_location, m.m_warehouse_location) ELSE kept.warehouse_location END AS warehouse_location, CASE WHEN f.i_status THEN coalesce(kept.status, m.m_status) ELSE kept.status END AS status, CASE WHEN f.i_product_id THEN coalesce(kept.product_id, m.m_product_id) ELSE kept.product_id END AS product_id, CASE WHEN f.i_supplier_id THEN coalesce(kept.supplier_id, m.m_supplier_id) ELSE kept.supplier_id END AS supplier_id, CASE WHEN f.i_date_received THEN coalesce(kept.date_received, m.m_date_received) ELSE kept.date_received END AS date_received, CASE WHEN f.i_last_order_date THEN coalesce(kept.last_order_date, m.m_last_order_date) ELSE kept.last_order_date END AS last_order_date, CASE WHEN f.i_expiration_date THEN coalesce(kept.expiration_date, m.m_expiration_date) ELSE kept.expiration_date END AS expiration_date FROM kept, f, m),
uniq AS (SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY product_name, category, supplier_name, warehouse_location, status, product_id, supplier_id, date_received, last_order_date, expiration_date ORDER BY file_name, line_no) = 1),
clean AS (SELECT product_name, category, supplier_name, warehouse_location, status, product_id, supplier_id,
  coalesce(
    CASE WHEN regexp_full_match(date_received, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_received, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_received, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_received, '%Y-%m-%d %H:%M:%S') END) AS date_received,
  coalesce(
    CASE WHEN regexp_full_match(last_order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(last_order_date, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(last_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_order_date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(last_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(last_order_date, '%Y-%m-%d %H:%M:%S') END) AS last_order_date,
  coalesce(
    CASE WHEN regexp_full_match(expiration_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(expiration_date, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(expiration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(expiration_date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(expiration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(expiration_date, '%Y-%m-%d %H:%M:%S') END) AS expiration_date
  FROM uniq)
SELECT product_name, category, supplier_name, warehouse_location, status, product_id, supplier_id, date_received, last_order_date, expiration_date FROM clean WHERE NOT ((product_name IS NULL) OR (coalesce(length(rtrim(product_name)) > 50, false)) OR (category IS NULL) OR (coalesce(length(rtrim(category)) > 50, false)) OR (supplier_name IS NULL) OR (coalesce(length(rtrim(supplier_name)) > 50, false)) OR (warehouse_location IS NULL) OR (coalesce(length(rtrim(warehouse_location)) > 50, false)) OR (status IS NULL) OR (coalesce(length(rtrim(status)) > 20, false)) OR (product_id IS NULL) OR (coalesce(length(rtrim(product_id)) > 30, false)) OR (supplier_id IS NULL) OR (coalesce(length(rtrim(supplier_id)) > 30, false)) OR (date_received IS NULL) OR (last_order_date IS NULL) OR (expiration_date IS NULL))
