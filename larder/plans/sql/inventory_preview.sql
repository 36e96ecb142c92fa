-- Any five rows of the loaded table (the row choice is unspecified).
SELECT * FROM stock_loaded LIMIT 5
