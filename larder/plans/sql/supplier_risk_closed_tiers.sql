-- Suppliers per backorder-risk tier with 16.67 and 50.00 counted as medium.
WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'Backordered') AS b FROM stock_loaded GROUP BY supplier_name),
r AS (SELECT ((20000 * b + n) // (2 * n)) AS rate100 FROM s),
c AS (SELECT count(*) FILTER (WHERE rate100 > 5000) AS hi, count(*) FILTER (WHERE rate100 >= 1667 AND rate100 <= 5000) AS md,
             count(*) FILTER (WHERE rate100 < 1667) AS lo, count(*) AS total FROM r)
SELECT CAST(hi AS BIGINT) AS high_risk, CASE WHEN total > 0 THEN ((20000 * hi + total) // (2 * total)) / 100.0 END AS high_risk_pct,
       CAST(md AS BIGINT) AS medium_risk, CASE WHEN total > 0 THEN ((20000 * md + total) // (2 * total)) / 100.0 END AS medium_risk_pct,
       CAST(lo AS BIGINT) AS low_risk, CASE WHEN total > 0 THEN ((20000 * lo + total) // (2 * total)) / 100.0 END AS low_risk_pct,
       CAST(total AS BIGINT) AS total
FROM c
