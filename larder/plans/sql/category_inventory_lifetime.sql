-- Mean whole days from receipt to last order per category, rounded half away from zero in integers.
WITH d AS (SELECT category, date_sub('day', date_received, last_order_date) AS days FROM stock_loaded),
s AS (SELECT category, sum(days) AS s, count(days) AS n FROM d GROUP BY category)
SELECT category, sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS avg_inventory_lifetime_days
FROM s ORDER BY avg_inventory_lifetime_days DESC, category
