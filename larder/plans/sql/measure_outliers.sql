-- Stock figures more than one and a half quartile distances outside the middle half of their column.
WITH cells AS (
  SELECT row_no, u.column_name, u.value FROM stock_measures, LATERAL (
    SELECT unnest(['Stock_Quantity', 'Reorder_Level', 'Unit_Price', 'Sales_Volume', 'Turnover_Rate']) AS column_name,
           unnest([Stock_Quantity, Reorder_Level, Unit_Price, Sales_Volume, Turnover_Rate]) AS value) u
  WHERE u.value IS NOT NULL AND NOT isnan(u.value)),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75 FROM cells GROUP BY column_name),
fences AS (SELECT column_name, p25 - 1.5 * (p75 - p25) AS low_fence, p75 + 1.5 * (p75 - p25) AS high_fence FROM q)
SELECT row_no, column_name, value, low_fence, high_fence FROM cells JOIN fences USING (column_name)
WHERE value < low_fence - 0.000001 OR value > high_fence + 0.000001
