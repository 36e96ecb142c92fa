-- Data problems of each export file and column: gaps, values that can't be loaded, and values not seen in earlier files.
WITH files AS (SELECT file_name, row_number() OVER (ORDER BY min(row_no)) AS received, count(*) AS total FROM stock_raw GROUP BY file_name),
cells AS (SELECT file_name, column_name, value FROM stock_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (Product_Name, Catagory, Supplier_Name, Warehouse_Location, Status_, Product_ID, Supplier_ID, Date_Received, Last_Order_Date, Expiration_Date))),
judged AS (SELECT *, CASE
  WHEN column_name LIKE '%Date%' THEN value IS NOT NULL AND coalesce(
    CASE WHEN regexp_full_match(value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(value, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') END) IS NULL
  ELSE length(rtrim(value)) > CASE column_name WHEN 'Status_' THEN 20 WHEN 'Product_ID' THEN 30 WHEN 'Supplier_ID' THEN 30 ELSE 50 END
  END AS misfit FROM cells),
firsts AS (SELECT column_name, value, min(received) AS received FROM cells JOIN files USING (file_name) WHERE value IS NOT NULL GROUP BY ALL),
new AS (SELECT column_name, received, count(*) AS new_values FROM firsts GROUP BY ALL)
SELECT file_name, received, column_name, total, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE misfit) AS misfits, coalesce(new_values, 0) AS new_values
FROM judged JOIN files USING (file_name) LEFT JOIN new USING (column_name, received) GROUP BY ALL
