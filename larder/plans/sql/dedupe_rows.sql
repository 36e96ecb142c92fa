-- From each group of rows equal in the ten data columns, the row first in file order.
SELECT "row_no", "file_name", "exported_at", "Product_Name", "Catagory", "Supplier_Name", "Warehouse_Location", "Status_", "Product_ID", "Supplier_ID", "Date_Received", "Last_Order_Date", "Expiration_Date" FROM stock_raw
QUALIFY row_number() OVER (PARTITION BY "Product_Name", "Catagory", "Supplier_Name", "Warehouse_Location", "Status_", "Product_ID", "Supplier_ID", "Date_Received", "Last_Order_Date", "Expiration_Date" ORDER BY row_no) = 1
