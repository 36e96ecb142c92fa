-- Number and share of warehouses holding any discontinued rows.
WITH w AS (SELECT count(*) FILTER (WHERE status = 'Discontinued') AS d FROM stock_loaded GROUP BY warehouse_location),
c AS (SELECT count(*) FILTER (WHERE d > 0) AS yes, count(*) FILTER (WHERE d <= 0) AS no, count(*) AS total FROM w)
SELECT CAST(yes AS BIGINT) AS with_discontinued, CASE WHEN total > 0 THEN ((20000 * yes + total) // (2 * total)) / 100.0 END AS with_discontinued_pct,
       CAST(no AS BIGINT) AS without_discontinued, CASE WHEN total > 0 THEN ((20000 * no + total) // (2 * total)) / 100.0 END AS without_discontinued_pct,
       CAST(total AS BIGINT) AS total
FROM c
