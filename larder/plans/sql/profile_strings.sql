-- Per export column: values, distinct values, the commonest value and its count.
SELECT column_name, non_null, n_unique, top, CAST(freq AS BIGINT) AS freq FROM (
SELECT 0 AS pos, 'Product_Name' AS column_name, CAST(count("Product_Name") AS BIGINT) AS non_null, CAST(count(DISTINCT "Product_Name") AS BIGINT) AS n_unique, (SELECT v FROM (SELECT "Product_Name" AS v, count(*) AS n FROM stock_raw WHERE "Product_Name" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS top, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM stock_raw WHERE "Product_Name" IS NOT NULL GROUP BY "Product_Name")), 0) AS freq FROM stock_raw
UNION ALL SELECT 1 AS pos, 'Catagory' AS column_name, CAST(count("Catagory") AS BIGINT) AS non_null, CAST(count(DISTINCT "Catagory") AS BIGINT) AS n_unique, (SELECT v FROM (SELECT "Catagory" AS v, count(*) AS n FROM stock_raw WHERE "Catagory" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS top, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM stock_raw WHERE "Catagory" IS NOT NULL GROUP BY "Catagory")), 0) AS freq FROM stock_raw
UNION ALL SELECT 2 AS pos, 'Supplier_Name' AS column_name, CAST(count("Supplier_Name") AS BIGINT) AS non_null, CAST(count(DISTINCT "Supplier_Name") AS BIGINT) AS n_unique, (SELECT v FROM (SELECT "Supplier_Name" AS v, count(*) AS n FROM stock_raw WHERE "Supplier_Name" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS top, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM stock_raw WHERE "Supplier_Name" IS NOT NULL GROUP BY "Supplier_Name")), 0) AS freq FROM stock_raw
UNION ALL SELECT 3 AS pos, 'Warehouse_Location' AS column_name, CAST(count("Warehouse_Location") AS BIGINT) AS non_null, CAST(count(DISTINCT "Warehouse_Location") AS BIGINT) AS n_unique, (SELECT v FROM (SELECT "Warehouse_Location" AS v, count(*) AS n FROM stock_raw WHERE "Warehouse_Location" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS top, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM stock_raw WHERE "Warehouse_Location" IS NOT NULL GROUP BY "Warehouse_Location")), 0) AS freq FROM stock_raw
UNION ALL SELECT 4 AS pos, 'Status_' AS column_name, CAST(count("Status_") AS BIGINT) AS non_null, CAST(count(DISTINCT "Status_") AS BIGINT) AS n_unique, (SELECT v FROM (SELECT "Status_" AS v, count(*) AS n FROM stock_raw WHERE "Status_" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS top, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM stock_raw WHERE "Status_" IS NOT NULL GROUP BY "Status_")), 0) AS freq FROM stock_raw
UNION ALL SELECT 5 AS pos, 'Product_ID' AS column_name, CAST(count("Product_ID") AS BIGINT) AS non_null, CAST(count(DISTINCT "Product_ID") AS BIGINT) AS n_unique, (SELECT v FROM (SELECT "Product_ID" AS v, count(*) AS n FROM stock_raw WHERE "Product_ID" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS top, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM stock_raw WHERE "Product_ID" IS NOT NULL GROUP BY "Product_ID")), 0) AS freq FROM stock_raw
UNION ALL SELECT 6 AS pos, 'Supplier_ID' AS column_name, CAST(count("Supplier_ID") AS BIGINT) AS non_null, CAST(count(DISTINCT "Supplier_ID") AS BIGINT) AS n_unique, (SELECT v FROM (SELECT "Supplier_ID" AS v, count(*) AS n FROM stock_raw WHERE "Supplier_ID" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS top, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM stock_raw WHERE "Supplier_ID" IS NOT NULL GROUP BY "Supplier_ID")), 0) AS freq FROM stock_raw
UNION ALL SELECT 7 AS pos, 'Date_Received' AS column_name, CAST(count("Date_Received") AS BIGINT) AS non_null, CAST(count(DISTINCT "Date_Received") AS BIGINT) AS n_unique, (SELECT v FROM (SELECT "Date_Received" AS v, count(*) AS n FROM stock_raw WHERE "Date_Received" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS top, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM stock_raw WHERE "Date_Received" IS NOT NULL GROUP BY "Date_Received")), 0) AS freq FROM stock_raw
UNION ALL SELECT 8 AS pos, 'Last_Order_Date' AS column_name, CAST(count("Last_Order_Date") AS BIGINT) AS non_null, CAST(count(DISTINCT "Last_Order_Date") AS BIGINT) AS n_unique, (SELECT v FROM (SELECT "Last_Order_Date" AS v, count(*) AS n FROM stock_raw WHERE "Last_Order_Date" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS top, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM stock_raw WHERE "Last_Order_Date" IS NOT NULL GROUP BY "Last_Order_Date")), 0) AS freq FROM stock_raw
UNION ALL SELECT 9 AS pos, 'Expiration_Date' AS column_name, CAST(count("Expiration_Date") AS BIGINT) AS non_null, CAST(count(DISTINCT "Expiration_Date") AS BIGINT) AS n_unique, (SELECT v FROM (SELECT "Expiration_Date" AS v, count(*) AS n FROM stock_raw WHERE "Expiration_Date" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS top, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM stock_raw WHERE "Expiration_Date" IS NOT NULL GROUP BY "Expiration_Date")), 0) AS freq FROM stock_raw) ORDER BY pos
