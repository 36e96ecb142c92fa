-- Position, type and present values of each measures column, with the row count.
SELECT CAST(1 AS INTEGER) AS position, 'row_no' AS column_name, 'bigint' AS data_type, CAST(count("row_no") AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM stock_measures
UNION ALL SELECT CAST(2 AS INTEGER) AS position, 'Product_ID' AS column_name, 'string' AS data_type, CAST(count("Product_ID") AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM stock_measures
UNION ALL SELECT CAST(3 AS INTEGER) AS position, 'Catagory' AS column_name, 'string' AS data_type, CAST(count("Catagory") AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM stock_measures
UNION ALL SELECT CAST(4 AS INTEGER) AS position, 'Stock_Quantity' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE "Stock_Quantity" IS NOT NULL AND NOT isnan("Stock_Quantity")) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM stock_measures
UNION ALL SELECT CAST(5 AS INTEGER) AS position, 'Reorder_Level' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE "Reorder_Level" IS NOT NULL AND NOT isnan("Reorder_Level")) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM stock_measures
UNION ALL SELECT CAST(6 AS INTEGER) AS position, 'Unit_Price' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE "Unit_Price" IS NOT NULL AND NOT isnan("Unit_Price")) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM stock_measures
UNION ALL SELECT CAST(7 AS INTEGER) AS position, 'Sales_Volume' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE "Sales_Volume" IS NOT NULL AND NOT isnan("Sales_Volume")) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM stock_measures
UNION ALL SELECT CAST(8 AS INTEGER) AS position, 'Turnover_Rate' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE "Turnover_Rate" IS NOT NULL AND NOT isnan("Turnover_Rate")) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM stock_measures
