-- Raw rows present in every column whose null policy is drop.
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
f AS (SELECT
  "n_Product_Name" > 0 AND "n_Product_Name" * 100 < 5 * n_rows AS "d_Product_Name",
  "n_Product_Name" * 100 > 5 * n_rows AS "i_Product_Name",
  "n_Catagory" > 0 AND "n_Catagory" * 100 < 5 * n_rows AS "d_Catagory",
  "n_Catagory" * 100 > 5 * n_rows AS "i_Catagory",
  "n_Supplier_Name" > 0 AND "n_Supplier_Name" * 100 < 5 * n_rows AS "d_Supplier_Name",
  "n_Supplier_Name" * 100 > 5 * n_rows AS "i_Supplier_Name",
  "n_Warehouse_Location" > 0 AND "n_Warehouse_Location" * 100 < 5 * n_rows AS "d_Warehouse_Location",
  "n_Warehouse_Location" * 100 > 5 * n_rows AS "i_Warehouse_Location",
  "n_Status_" > 0 AND "n_Status_" * 100 < 5 * n_rows AS "d_Status_",
  "n_Status_" * 100 > 5 * n_rows AS "i_Status_",
  "n_Product_ID" > 0 AND "n_Product_ID" * 100 < 5 * n_rows AS "d_Product_ID",
  "n_Product_ID" * 100 > 5 * n_rows AS "i_Product_ID",
  "n_Supplier_ID" > 0 AND "n_Supplier_ID" * 100 < 5 * n_rows AS "d_Supplier_ID",
  "n_Supplier_ID" * 100 > 5 * n_rows AS "i_Supplier_ID",
  "n_Date_Received" > 0 AND "n_Date_Received" * 100 < 5 * n_rows AS "d_Date_Received",
  "n_Date_Received" * 100 > 5 * n_rows AS "i_Date_Received",
  "n_Last_Order_Date" > 0 AND "n_Last_Order_Date" * 100 < 5 * n_rows AS "d_Last_Order_Date",
  "n_Last_Order_Date" * 100 > 5 * n_rows AS "i_Last_Order_Date",
  "n_Expiration_Date" > 0 AND "n_Expiration_Date" * 100 < 5 * n_rows AS "d_Expiration_Date",
  "n_Expiration_Date" * 100 > 5 * n_rows AS "i_Expiration_Date"
FROM k),
kept AS (SELECT r.* FROM stock_raw r, f WHERE NOT (f."d_Product_Name" AND r."Product_Name" IS NULL)
  AND NOT (f."d_Catagory" AND r."Catagory" IS NULL)
  AND NOT (f."d_Supplier_Name" AND r."Supplier_Name" IS NULL)
  AND NOT (f."d_Warehouse_Location" AND r."Warehouse_Location" IS NULL)
  AND NOT (f."d_Status_" AND r."Status_" IS NULL)
  AND NOT (f."d_Product_ID" AND r."Product_ID" IS NULL)
  AND NOT (f."d_Supplier_ID" AND r."Supplier_ID" IS NULL)
  AND NOT (f."d_Date_Received" AND r."Date_Received" IS NULL)
  AND NOT (f."d_Last_Order_Date" AND r."Last_Order_Date" IS NULL)
  AND NOT (f."d_Expiration_Date" AND r."Expiration_Date" IS NULL))
SELECT "row_no", "file_name", "exported_at", "Product_Name", "Catagory", "Supplier_Name", "Warehouse_Location", "Status_", "Product_ID", "Supplier_ID", "Date_Received", "Last_Order_Date", "Expiration_Date" FROM kept
