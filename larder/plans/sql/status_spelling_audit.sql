WITH vals AS (
  SELECT 'status' AS column_name, status AS value FROM stock_loaded WHERE status IS NOT NULL
  UNION ALL SELECT 'category', category FROM stock_loaded WHERE category IS NOT NULL
), counted AS (
  SELECT column_name, value, lower(regexp_replace(value, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS folded, count(*) AS total
  FROM vals GROUP BY ALL
), canonical AS (
  SELECT 'status' AS column_name, lower(s) AS folded, s AS canonical_value
  FROM (VALUES ('Active'), ('Backordered'), ('Discontinued')) AS t(s)
  UNION ALL
  SELECT column_name, folded, canonical_value FROM (
    SELECT column_name, folded, value AS canonical_value,
           row_number() OVER (PARTITION BY folded ORDER BY total DESC, value) AS place
    FROM counted WHERE column_name = 'category') WHERE place = 1
)
SELECT column_name, value, canonical_value, total
FROM counted JOIN canonical USING (column_name, folded) WHERE value <> canonical_value
