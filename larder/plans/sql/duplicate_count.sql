-- Rows repeating an earlier row's ten data columns.
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT "Product_Name", "Catagory", "Supplier_Name", "Warehouse_Location", "Status_", "Product_ID", "Supplier_ID", "Date_Received", "Last_Order_Date", "Expiration_Date" FROM stock_raw)) AS BIGINT) AS duplicate_rows FROM stock_raw
