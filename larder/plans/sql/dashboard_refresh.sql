-- Every figure that the eight report views show over the freshly loaded rows.
{{cleaned_export}},
s AS (SELECT supplier_name, count(*) AS total_supply,
  count(*) FILTER (WHERE status = 'Backordered') AS total_backordered,
  count(*) FILTER (WHERE status = 'Discontinued') AS total_discontinued,
  count(*) FILTER (WHERE status = 'Active') AS total_active FROM loaded GROUP BY ALL),
r AS (SELECT *, rank() OVER (ORDER BY total_discontinued DESC) AS discontinued_rank, rank() OVER (ORDER BY total_active DESC) AS active_rank FROM s),
life AS (SELECT category, sum(date_sub('day', date_received, last_order_date)) AS days, count(*) AS n FROM loaded GROUP BY ALL)
SELECT 'statistical_category' AS view_name, category AS item, 'total' AS measure, count(*)::DOUBLE AS value FROM loaded GROUP BY ALL
UNION ALL SELECT 'statistical_supplier_name', supplier_name, 'total', total_supply FROM s
UNION ALL SELECT 'vw_inventory_shelf_life_analysis_',
  CASE WHEN expiration_date - date_received >= INTERVAL 0 DAY AND expiration_date - date_received < INTERVAL 30 DAY THEN '30 days'
       WHEN expiration_date - date_received >= INTERVAL 30 DAY AND expiration_date - date_received < INTERVAL 60 DAY THEN '30 - 60 days'
       ELSE '> 60 days' END, 'rows', count(*) FROM loaded GROUP BY ALL
UNION ALL SELECT 'supplier_backorder_rate', supplier_name, 'total_supply', total_supply FROM s
UNION ALL SELECT 'supplier_backorder_rate', supplier_name, 'total_backordered', total_backordered FROM s
UNION ALL SELECT 'supplier_backorder_rate', supplier_name, 'backorder_pct', ((20000 * total_backordered + total_supply) // (2 * total_supply)) / 100.0 FROM s
UNION ALL SELECT 'vw_expired_order_violations', product_id, 'rows', count(*) FROM loaded WHERE last_order_date > expiration_date GROUP BY ALL
UNION ALL SELECT 'vw_warehouse_discontinued_products', warehouse_location, 'total', count(*) FILTER (WHERE status = 'Discontinued') FROM loaded GROUP BY ALL
UNION ALL SELECT 'vw_category_inventory_lifetime', category, 'avg_inventory_lifetime_days', sign(days) * ((200 * abs(days) + n) // (2 * n)) / 100.0 FROM life
UNION ALL SELECT 'supplier_status_ranking_view', supplier_name, 'total_discontinued', total_discontinued FROM r
UNION ALL SELECT 'supplier_status_ranking_view', supplier_name, 'total_active', total_active FROM r
UNION ALL SELECT 'supplier_status_ranking_view', supplier_name, 'discontinued_rank', discontinued_rank FROM r
UNION ALL SELECT 'supplier_status_ranking_view', supplier_name, 'active_rank', active_rank FROM r
