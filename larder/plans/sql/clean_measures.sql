-- The measures cleaned: null policy, drop, mode fill, neighbour imputation over the kept rows
-- (every pair compared directly), keep-first de-duplication, lower-case names.
WITH r0 AS (SELECT row_no, Product_ID, Catagory,
  CASE WHEN isnan("Stock_Quantity") THEN NULL ELSE "Stock_Quantity" END AS x1,
  CASE WHEN isnan("Reorder_Level") THEN NULL ELSE "Reorder_Level" END AS x2,
  CASE WHEN isnan("Unit_Price") THEN NULL ELSE "Unit_Price" END AS x3,
  CASE WHEN isnan("Sales_Volume") THEN NULL ELSE "Sales_Volume" END AS x4,
  CASE WHEN isnan("Turnover_Rate") THEN NULL ELSE "Turnover_Rate" END AS x5
  FROM stock_measures),
k AS (SELECT count(*) AS n, count(*) FILTER (WHERE Product_ID IS NULL) AS n_Product_ID, count(*) FILTER (WHERE Catagory IS NULL) AS n_Catagory, count(*) FILTER (WHERE x1 IS NULL) AS n_x1, count(*) FILTER (WHERE x2 IS NULL) AS n_x2, count(*) FILTER (WHERE x3 IS NULL) AS n_x3, count(*) FILTER (WHERE x4 IS NULL) AS n_x4, count(*) FILTER (WHERE x5 IS NULL) AS n_x5 FROM r0),
f AS (SELECT n_Product_ID > 0 AND n_Product_ID * 100 < 5 * n AS d_Product_ID, n_Product_ID * 100 > 5 * n AS i_Product_ID, n_Catagory > 0 AND n_Catagory * 100 < 5 * n AS d_Catagory, n_Catagory * 100 > 5 * n AS i_Catagory, n_x1 > 0 AND n_x1 * 100 < 5 * n AS d_x1, n_x1 * 100 > 5 * n AS i_x1, n_x2 > 0 AND n_x2 * 100 < 5 * n AS d_x2, n_x2 * 100 > 5 * n AS i_x2, n_x3 > 0 AND n_x3 * 100 < 5 * n AS d_x3, n_x3 * 100 > 5 * n AS i_x3, n_x4 > 0 AND n_x4 * 100 < 5 * n AS d_x4, n_x4 * 100 > 5 * n AS i_x4, n_x5 > 0 AND n_x5 * 100 < 5 * n AS d_x5, n_x5 * 100 > 5 * n AS i_x5 FROM k),
kept0 AS (SELECT r.* FROM r0 r, f WHERE NOT (f.d_Product_ID AND r.Product_ID IS NULL) AND NOT (f.d_Catagory AND r.Catagory IS NULL) AND NOT (f.d_x1 AND r.x1 IS NULL) AND NOT (f.d_x2 AND r.x2 IS NULL) AND NOT (f.d_x3 AND r.x3 IS NULL) AND NOT (f.d_x4 AND r.x4 IS NULL) AND NOT (f.d_x5 AND r.x5 IS NULL)),
mo AS (SELECT (SELECT v FROM (SELECT Product_ID AS v, count(*) AS c FROM kept0 WHERE Product_ID IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1) AS m_Product_ID, (SELECT v FROM (SELECT Catagory AS v, count(*) AS c FROM kept0 WHERE Catagory IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1) AS m_Catagory),
kept AS (SELECT kept0.row_no, CASE WHEN f.i_Product_ID THEN coalesce(kept0.Product_ID, mo.m_Product_ID) ELSE kept0.Product_ID END AS Product_ID, CASE WHEN f.i_Catagory THEN coalesce(kept0.Catagory, mo.m_Catagory) ELSE kept0.Catagory END AS Catagory, kept0.x1, kept0.x2, kept0.x3, kept0.x4, kept0.x5 FROM kept0, f, mo),
cells AS (SELECT r.row_no, 1 AS j FROM kept r, f WHERE f.i_x1 AND r.x1 IS NULL
  UNION ALL SELECT r.row_no, 2 AS j FROM kept r, f WHERE f.i_x2 AND r.x2 IS NULL
  UNION ALL SELECT r.row_no, 3 AS j FROM kept r, f WHERE f.i_x3 AND r.x3 IS NULL
  UNION ALL SELECT r.row_no, 4 AS j FROM kept r, f WHERE f.i_x4 AND r.x4 IS NULL
  UNION ALL SELECT r.row_no, 5 AS j FROM kept r, f WHERE f.i_x5 AND r.x5 IS NULL),
pairs AS (
  SELECT c.row_no, c.j, d.row_no AS drow, CASE c.j WHEN 1 THEN d.x1 WHEN 2 THEN d.x2 WHEN 3 THEN d.x3 WHEN 4 THEN d.x4 WHEN 5 THEN d.x5 END AS dval,
    CASE WHEN (f.i_x1 AND c.j <> 1 AND r.x1 IS NOT NULL AND d.x1 IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (f.i_x2 AND c.j <> 2 AND r.x2 IS NOT NULL AND d.x2 IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (f.i_x3 AND c.j <> 3 AND r.x3 IS NOT NULL AND d.x3 IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (f.i_x4 AND c.j <> 4 AND r.x4 IS NOT NULL AND d.x4 IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (f.i_x5 AND c.j <> 5 AND r.x5 IS NOT NULL AND d.x5 IS NOT NULL) THEN 1 ELSE 0 END AS p,
    CASE WHEN (f.i_x1 AND c.j <> 1 AND r.x1 IS NOT NULL AND d.x1 IS NOT NULL) THEN (r.x1::DECIMAL(38,10) - d.x1::DECIMAL(38,10)) * (r.x1::DECIMAL(38,10) - d.x1::DECIMAL(38,10)) ELSE 0 END + CASE WHEN (f.i_x2 AND c.j <> 2 AND r.x2 IS NOT NULL AND d.x2 IS NOT NULL) THEN (r.x2::DECIMAL(38,10) - d.x2::DECIMAL(38,10)) * (r.x2::DECIMAL(38,10) - d.x2::DECIMAL(38,10)) ELSE 0 END + CASE WHEN (f.i_x3 AND c.j <> 3 AND r.x3 IS NOT NULL AND d.x3 IS NOT NULL) THEN (r.x3::DECIMAL(38,10) - d.x3::DECIMAL(38,10)) * (r.x3::DECIMAL(38,10) - d.x3::DECIMAL(38,10)) ELSE 0 END + CASE WHEN (f.i_x4 AND c.j <> 4 AND r.x4 IS NOT NULL AND d.x4 IS NOT NULL) THEN (r.x4::DECIMAL(38,10) - d.x4::DECIMAL(38,10)) * (r.x4::DECIMAL(38,10) - d.x4::DECIMAL(38,10)) ELSE 0 END + CASE WHEN (f.i_x5 AND c.j <> 5 AND r.x5 IS NOT NULL AND d.x5 IS NOT NULL) THEN (r.x5::DECIMAL(38,10) - d.x5::DECIMAL(38,10)) * (r.x5::DECIMAL(38,10) - d.x5::DECIMAL(38,10)) ELSE 0 END AS s
  FROM cells c JOIN kept r ON r.row_no = c.row_no CROSS JOIN f
  JOIN kept d ON CASE c.j WHEN 1 THEN d.x1 WHEN 2 THEN d.x2 WHEN 3 THEN d.x3 WHEN 4 THEN d.x4 WHEN 5 THEN d.x5 END IS NOT NULL),
ranked AS (SELECT row_no, j, dval, row_number() OVER (PARTITION BY row_no, j ORDER BY s * (60 // p), drow) AS rk
           FROM pairs WHERE p > 0),
fills AS (SELECT row_no, j, avg(dval) AS fill FROM ranked WHERE rk <= 10 GROUP BY row_no, j),
means AS (SELECT avg(x1) AS a1, avg(x2) AS a2, avg(x3) AS a3, avg(x4) AS a4, avg(x5) AS a5 FROM kept),
imputed AS (SELECT kept.row_no, kept.Product_ID, kept.Catagory,
  CASE WHEN f.i_x1 AND kept.x1 IS NULL THEN coalesce(fl1.fill, means.a1) ELSE kept.x1 END AS x1,
  CASE WHEN f.i_x2 AND kept.x2 IS NULL THEN coalesce(fl2.fill, means.a2) ELSE kept.x2 END AS x2,
  CASE WHEN f.i_x3 AND kept.x3 IS NULL THEN coalesce(fl3.fill, means.a3) ELSE kept.x3 END AS x3,
  CASE WHEN f.i_x4 AND kept.x4 IS NULL THEN coalesce(fl4.fill, means.a4) ELSE kept.x4 END AS x4,
  CASE WHEN f.i_x5 AND kept.x5 IS NULL THEN coalesce(fl5.fill, means.a5) ELSE kept.x5 END AS x5
  FROM kept CROSS JOIN f CROSS JOIN means
  LEFT JOIN fills fl1 ON fl1.row_no = kept.row_no AND fl1.j = 1
  LEFT JOIN fills fl2 ON fl2.row_no = kept.row_no AND fl2.j = 2
  LEFT JOIN fills fl3 ON fl3.row_no = kept.row_no AND fl3.j = 3
  LEFT JOIN fills fl4 ON fl4.row_no = kept.row_no AND fl4.j = 4
  LEFT JOIN fills fl5 ON fl5.row_no = kept.row_no AND fl5.j = 5)
SELECT row_no, Product_ID AS product_id, Catagory AS category, x1 AS stock_quantity, x2 AS reorder_level,
       x3 AS unit_price, x4 AS sales_volume, x5 AS turnover_rate
FROM imputed
QUALIFY row_number() OVER (PARTITION BY Product_ID, Catagory, x1, x2, x3, x4, x5 ORDER BY row_no) = 1
