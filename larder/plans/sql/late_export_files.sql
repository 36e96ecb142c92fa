WITH lines AS (
  SELECT 'stock_raw' AS source, file_name, exported_at, row_no FROM stock_raw
  UNION ALL SELECT 'stock_status_exports', file_name, exported_at, row_no FROM stock_status_exports
), files AS (
  SELECT source, file_name, min(exported_at) AS exported_at, min(row_no) AS first_row, count(*) AS total FROM lines GROUP BY ALL
), dated AS (
  SELECT *, max(exported_at) OVER (
    PARTITION BY source ORDER BY first_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM files
)
SELECT source, file_name, exported_at, latest_before, total FROM dated WHERE latest_before > exported_at
