WITH rates AS (
  SELECT supplier_name, 
         (20000 * count(*) FILTER (status = 'Backordered') + count(*)) // (2 * count(*)) / 100.0 AS backorder_pct
  FROM stock_loaded GROUP BY 1
), served AS (
  SELECT category, supplier_name, backorder_pct, count(*) FILTER (status = 'Active') AS active
  FROM stock_loaded JOIN rates USING (supplier_name) GROUP BY ALL
), candidates AS (
  SELECT *, rank() OVER (PARTITION BY category ORDER BY active DESC) AS candidate_rank
  FROM served WHERE backorder_pct < 16.67 AND active > 0
)
SELECT s.supplier_name, s.backorder_pct, s.category, c.supplier_name AS candidate_name, c.backorder_pct AS candidate_pct,
       c.active AS candidate_active, c.candidate_rank
FROM served s LEFT JOIN candidates c ON s.category = c.category AND c.candidate_rank <= 3
WHERE s.backorder_pct > 50
