-- One row per category: counts, short shelf life, mean lifetime and supplier names.
WITH b AS (SELECT category, supplier_name,
             expiration_date >= date_received AND expiration_date < date_received + INTERVAL 30 DAY AS e30,
             expiration_date >= date_received + INTERVAL 30 DAY AND expiration_date < date_received + INTERVAL 60 DAY AS e60,
             date_sub('day', date_received, last_order_date) AS days
           FROM stock_loaded),
s AS (SELECT category, count(*) AS total, count(*) FILTER (WHERE e30) AS t30, count(*) FILTER (WHERE e60) AS t60,
             sum(days) AS s, count(days) AS n, count(DISTINCT supplier_name) AS names FROM b GROUP BY category)
SELECT category, CAST(total AS BIGINT) AS total, CAST(t30 AS BIGINT) AS total_expiring_30_days,
       CAST(t60 AS BIGINT) AS total_expiring_60_days,
       sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS avg_inventory_lifetime_days,
       CAST(names AS BIGINT) AS supplier_names
FROM s
