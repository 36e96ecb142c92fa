-- Export data columns holding any null.
SELECT column_name FROM (
SELECT 'Product_Name' AS column_name, count(*) FILTER (WHERE "Product_Name" IS NULL) AS n FROM stock_raw
UNION ALL SELECT 'Catagory' AS column_name, count(*) FILTER (WHERE "Catagory" IS NULL) AS n FROM stock_raw
UNION ALL SELECT 'Supplier_Name' AS column_name, count(*) FILTER (WHERE "Supplier_Name" IS NULL) AS n FROM stock_raw
UNION ALL SELECT 'Warehouse_Location' AS column_name, count(*) FILTER (WHERE "Warehouse_Location" IS NULL) AS n FROM stock_raw
UNION ALL SELECT 'Status_' AS column_name, count(*) FILTER (WHERE "Status_" IS NULL) AS n FROM stock_raw
UNION ALL SELECT 'Product_ID' AS column_name, count(*) FILTER (WHERE "Product_ID" IS NULL) AS n FROM stock_raw
UNION ALL SELECT 'Supplier_ID' AS column_name, count(*) FILTER (WHERE "Supplier_ID" IS NULL) AS n FROM stock_raw
UNION ALL SELECT 'Date_Received' AS column_name, count(*) FILTER (WHERE "Date_Received" IS NULL) AS n FROM stock_raw
UNION ALL SELECT 'Last_Order_Date' AS column_name, count(*) FILTER (WHERE "Last_Order_Date" IS NULL) AS n FROM stock_raw
UNION ALL SELECT 'Expiration_Date' AS column_name, count(*) FILTER (WHERE "Expiration_Date" IS NULL) AS n FROM stock_raw) WHERE n > 0
