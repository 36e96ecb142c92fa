-- Per measure column, NaN as missing: count, mean, sample deviation, extremes, quartiles.
SELECT column_name, non_null, mean, std, min, p25, p50, p75, max FROM (
SELECT 0 AS pos, 'Stock_Quantity' AS column_name, CAST(count(x) AS BIGINT) AS non_null, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT CASE WHEN isnan("Stock_Quantity") THEN NULL ELSE "Stock_Quantity" END AS x FROM stock_measures)
UNION ALL SELECT 1 AS pos, 'Reorder_Level' AS column_name, CAST(count(x) AS BIGINT) AS non_null, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT CASE WHEN isnan("Reorder_Level") THEN NULL ELSE "Reorder_Level" END AS x FROM stock_measures)
UNION ALL SELECT 2 AS pos, 'Unit_Price' AS column_name, CAST(count(x) AS BIGINT) AS non_null, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT CASE WHEN isnan("Unit_Price") THEN NULL ELSE "Unit_Price" END AS x FROM stock_measures)
UNION ALL SELECT 3 AS pos, 'Sales_Volume' AS column_name, CAST(count(x) AS BIGINT) AS non_null, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT CASE WHEN isnan("Sales_Volume") THEN NULL ELSE "Sales_Volume" END AS x FROM stock_measures)
UNION ALL SELECT 4 AS pos, 'Turnover_Rate' AS column_name, CAST(count(x) AS BIGINT) AS non_null, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT CASE WHEN isnan("Turnover_Rate") THEN NULL ELSE "Turnover_Rate" END AS x FROM stock_measures)) ORDER BY pos
