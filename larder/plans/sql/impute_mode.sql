-- Rows left by the drop step, with impute columns filled by their most frequent value.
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
  AND NOT (f."d_Expiration_Date" AND r."Expiration_Date" IS NULL)),
m AS (SELECT
  (SELECT v FROM (SELECT "Product_Name" AS v, count(*) AS n FROM kept WHERE "Product_Name" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS "m_Product_Name",
  (SELECT v FROM (SELECT "Catagory" AS v, count(*) AS n FROM kept WHERE "Catagory" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS "m_Catagory",
  (SELECT v FROM (SELECT "Supplier_Name" AS v, count(*) AS n FROM kept WHERE "Supplier_Name" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS "m_Supplier_Name",
  (SELECT v FROM (SELECT "Warehouse_Location" AS v, count(*) AS n FROM kept WHERE "Warehouse_Location" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS "m_Warehouse_Location",
  (SELECT v FROM (SELECT "Status_" AS v, count(*) AS n FROM kept WHERE "Status_" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS "m_Status_",
  (SELECT v FROM (SELECT "Product_ID" AS v, count(*) AS n FROM kept WHERE "Product_ID" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS "m_Product_ID",
  (SELECT v FROM (SELECT "Supplier_ID" AS v, count(*) AS n FROM kept WHERE "Supplier_ID" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS "m_Supplier_ID",
  (SELECT v FROM (SELECT "Date_Received" AS v, count(*) AS n FROM kept WHERE "Date_Received" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS "m_Date_Received",
  (SELECT v FROM (SELECT "Last_Order_Date" AS v, count(*) AS n FROM kept WHERE "Last_Order_Date" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS "m_Last_Order_Date",
  (SELECT v FROM (SELECT "Expiration_Date" AS v, count(*) AS n FROM kept WHERE "Expiration_Date" IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS "m_Expiration_Date"),
filled AS (SELECT kept.row_no, kept.file_name, kept.exported_at, CASE WHEN f."i_Product_Name" THEN coalesce(kept."Product_Name", m."m_Product_Name") ELSE kept."Product_Name" END AS "Product_Name", CASE WHEN f."i_Catagory" THEN coalesce(kept."Catagory", m."m_Catagory") ELSE kept."Catagory" END AS "Catagory", CASE WHEN f."i_Supplier_Name" THEN coalesce(kept."Supplier_Name", m."m_Supplier_Name") ELSE kept."Supplier_Name" END AS "Supplier_Name", CASE WHEN f."i_Warehouse_Location" THEN coalesce(kept."Warehouse_Location", m."m_Warehouse_Location") ELSE kept."Warehouse_Location" END AS "Warehouse_Location", CASE WHEN f."i_Status_" THEN coalesce(kept."Status_", m."m_Status_") ELSE kept."Status_" END AS "Status_", CASE WHEN f."i_Product_ID" THEN coalesce(kept."Product_ID", m."m_Product_ID") ELSE kept."Product_ID" END AS "Product_ID", CASE WHEN f."i_Supplier_ID" THEN coalesce(kept."Supplier_ID", m."m_Supplier_ID") ELSE kept."Supplier_ID" END AS "Supplier_ID", CASE WHEN f."i_Date_Received" THEN coalesce(kept."Date_Received", m."m_Date_Received") ELSE kept."Date_Received" END AS "Date_Received", CASE WHEN f."i_Last_Order_Date" THEN coalesce(kept."Last_Order_Date", m."m_Last_Order_Date") ELSE kept."Last_Order_Date" END AS "Last_Order_Date", CASE WHEN f."i_Expiration_Date" THEN coalesce(kept."Expiration_Date", m."m_Expiration_Date") ELSE kept."Expiration_Date" END AS "Expiration_Date" FROM kept, f, m)
SELECT "row_no", "file_name", "exported_at", "Product_Name", "Catagory", "Supplier_Name", "Warehouse_Location", "Status_", "Product_ID", "Supplier_ID", "Date_Received", "Last_Order_Date", "Expiration_Date" FROM filled
