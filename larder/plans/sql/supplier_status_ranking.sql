-- Every supplier ranked by discontinued and by active row counts.
WITH s AS (SELECT supplier_name,
             CAST(count(*) FILTER (WHERE status = 'Discontinued') AS BIGINT) AS total_discontinued,
             CAST(count(*) FILTER (WHERE status = 'Active') AS BIGINT) AS total_active
           FROM stock_loaded GROUP BY supplier_name)
SELECT supplier_name, total_discontinued, total_active,
       CAST(rank() OVER (ORDER BY total_discontinued DESC) AS BIGINT) AS discontinued_rank,
       CAST(rank() OVER (ORDER BY total_active DESC) AS BIGINT) AS active_rank
FROM s
