-- The raw export under the table's lower-case column names.
SELECT row_no, file_name, exported_at, "Product_Name" AS product_name, "Catagory" AS category, "Supplier_Name" AS supplier_name, "Warehouse_Location" AS warehouse_location, "Status_" AS status, "Product_ID" AS product_id, "Supplier_ID" AS supplier_id, "Date_Received" AS date_received, "Last_Order_Date" AS last_order_date, "Expiration_Date" AS expiration_date
FROM stock_raw
