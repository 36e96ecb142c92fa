-- Product names ranked by row count descending, ranks up to ten.
WITH t AS (SELECT product_name, CAST(count(*) AS BIGINT) AS total FROM stock_loaded GROUP BY product_name),
r AS (SELECT product_name, total, CAST(rank() OVER (ORDER BY total DESC) AS BIGINT) AS frequency_rank FROM t)
SELECT * FROM r WHERE frequency_rank <= 10 ORDER BY frequency_rank, product_name
