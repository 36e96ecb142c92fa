-- The last five raw rows, shown in file order.
SELECT * FROM (SELECT "row_no", "file_name", "exported_at", "Product_Name", "Catagory", "Supplier_Name", "Warehouse_Location", "Status_", "Product_ID", "Supplier_ID", "Date_Received", "Last_Order_Date", "Expiration_Date" FROM stock_raw ORDER BY row_no DESC LIMIT 5) ORDER BY row_no
