-- The numeric columns of the measures table.
SELECT row_no, "Stock_Quantity", "Reorder_Level", "Unit_Price", "Sales_Volume", "Turnover_Rate" FROM stock_measures
