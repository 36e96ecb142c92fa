-- Null count of every export data column.
SELECT 'Product_Name' AS column_name, CAST(count(*) FILTER (WHERE "Product_Name" IS NULL) AS BIGINT) AS null_count FROM stock_raw
UNION ALL SELECT 'Catagory' AS column_name, CAST(count(*) FILTER (WHERE "Catagory" IS NULL) AS BIGINT) AS null_count FROM stock_raw
UNION ALL SELECT 'Supplier_Name' AS column_name, CAST(count(*) FILTER (WHERE "Supplier_Name" IS NULL) AS BIGINT) AS null_count FROM stock_raw
UNION ALL SELECT 'Warehouse_Location' AS column_name, CAST(count(*) FILTER (WHERE "Warehouse_Location" IS NULL) AS BIGINT) AS null_count FROM stock_raw
UNION ALL SELECT 'Status_' AS column_name, CAST(count(*) FILTER (WHERE "Status_" IS NULL) AS BIGINT) AS null_count FROM stock_raw
UNION ALL SELECT 'Product_ID' AS column_name, CAST(count(*) FILTER (WHERE "Product_ID" IS NULL) AS BIGINT) AS null_count FROM stock_raw
UNION ALL SELECT 'Supplier_ID' AS column_name, CAST(count(*) FILTER (WHERE "Supplier_ID" IS NULL) AS BIGINT) AS null_count FROM stock_raw
UNION ALL SELECT 'Date_Received' AS column_name, CAST(count(*) FILTER (WHERE "Date_Received" IS NULL) AS BIGINT) AS null_count FROM stock_raw
UNION ALL SELECT 'Last_Order_Date' AS column_name, CAST(count(*) FILTER (WHERE "Last_Order_Date" IS NULL) AS BIGINT) AS null_count FROM stock_raw
UNION ALL SELECT 'Expiration_Date' AS column_name, CAST(count(*) FILTER (WHERE "Expiration_Date" IS NULL) AS BIGINT) AS null_count FROM stock_raw
