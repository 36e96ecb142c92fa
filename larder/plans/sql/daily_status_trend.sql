-- Items in each status at the end of every day with exports, and those that had another one, or none, the day before.
WITH seen AS (SELECT Product_ID AS product_id, exported_at AS seen_at, arg_max(Status_, row_no) AS status, max(row_no) AS row_no
  FROM stock_status_exports WHERE Product_ID IS NOT NULL AND Status_ IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT seen_at::DATE AS day FROM seen),
held AS (SELECT day, product_id, arg_max(status, seen_at) AS status FROM days JOIN seen ON seen.seen_at::DATE <= day GROUP BY ALL),
moved AS (SELECT day, status, lag(status) OVER (PARTITION BY product_id ORDER BY day) IS DISTINCT FROM status AS came FROM held)
SELECT day, status, count(*) AS items, count(*) FILTER (WHERE came) AS entered FROM moved GROUP BY ALL
