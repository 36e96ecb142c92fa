-- Per export column: drop rows below a 5% null share, impute above it, else keep.
WITH k AS (SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE "Product_Name" IS NULL) AS "n_Product_Name",
  count(*) FILTER (WHERE "Catagory" IS NULL) AS "n_Catagory",
  count(*) FILTER (WHERE "Supplier_Name" IS NULL) AS "n_Supplier_Name",
  count(*) FILTER (WHERE "Warehouse_Location" IS NULL) AS "n_Warehouse_Location",
  count(*) FILTER (WHERE "Status_" IS NULL) AS "n_Status_",
  count(*) FILTER (WHERE "Product_ID" IS NULL) AS "n_Product_ID",
  count(*) FILTER (WHERE "Supplier_ID" IS NULL) AS "n_Supplier_ID",
  count(*) FILTER (WHERE "Date_Received" IS NULL) AS "n_Date_Received",
  count(*) FILTER (WHERE "Last_Order_Date" IS NULL) AS "n_Last_Order_Date",
  count(*) FILTER (WHERE "Expiration_Date" IS NULL) AS "n_Expiration_Date"
FROM stock_raw),
p AS (SELECT 0 AS pos, 'Product_Name' AS column_name, "n_Product_Name" AS null_count, n_rows FROM k
UNION ALL SELECT 1 AS pos, 'Catagory' AS column_name, "n_Catagory" AS null_count, n_rows FROM k
UNION ALL SELECT 2 AS pos, 'Supplier_Name' AS column_name, "n_Supplier_Name" AS null_count, n_rows FROM k
UNION ALL SELECT 3 AS pos, 'Warehouse_Location' AS column_name, "n_Warehouse_Location" AS null_count, n_rows FROM k
UNION ALL SELECT 4 AS pos, 'Status_' AS column_name, "n_Status_" AS null_count, n_rows FROM k
UNION ALL SELECT 5 AS pos, 'Product_ID' AS column_name, "n_Product_ID" AS null_count, n_rows FROM k
UNION ALL SELECT 6 AS pos, 'Supplier_ID' AS column_name, "n_Supplier_ID" AS null_count, n_rows FROM k
UNION ALL SELECT 7 AS pos, 'Date_Received' AS column_name, "n_Date_Received" AS null_count, n_rows FROM k
UNION ALL SELECT 8 AS pos, 'Last_Order_Date' AS column_name, "n_Last_Order_Date" AS null_count, n_rows FROM k
UNION ALL SELECT 9 AS pos, 'Expiration_Date' AS column_name, "n_Expiration_Date" AS null_count, n_rows FROM k)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
  CASE WHEN null_count = 0 THEN 'keep'
       WHEN null_count * 100 < 5 * n_rows THEN 'drop'
       WHEN null_count * 100 > 5 * n_rows THEN 'impute'
       ELSE 'keep' END AS action
FROM p ORDER BY pos
