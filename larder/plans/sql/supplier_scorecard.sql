-- One row per supplier: backorder rate, risk tier and status ranks.
WITH s AS (SELECT supplier_name, count(*) AS n,
             count(*) FILTER (WHERE status = 'Backordered') AS b,
             count(*) FILTER (WHERE status = 'Active') AS a,
             count(*) FILTER (WHERE status = 'Discontinued') AS d
           FROM stock_loaded GROUP BY supplier_name),
r AS (SELECT *, (20000 * b + n) // (2 * n) AS rate100 FROM s)
SELECT supplier_name, CAST(n AS BIGINT) AS total_supply, CAST(b AS BIGINT) AS total_backordered,
       rate100 / 100.0 AS backorder_pct,
       CASE WHEN rate100 > 5000 THEN 'high' WHEN rate100 > 1667 AND rate100 < 5000 THEN 'medium'
            WHEN rate100 < 1667 THEN 'low' END AS risk_tier,
       CAST(a AS BIGINT) AS total_active, CAST(d AS BIGINT) AS total_discontinued,
       CAST(rank() OVER (ORDER BY a DESC) AS BIGINT) AS active_rank,
       CAST(rank() OVER (ORDER BY d DESC) AS BIGINT) AS discontinued_rank
FROM r
