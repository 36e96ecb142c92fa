-- Neighbour imputation: mean of the ten nearest rows by direct comparison of every pair;
-- squared distances times 60/p compare exactly in decimal, ties going to the smaller row_no.
WITH m0 AS (SELECT row_no, Catagory,
  CASE WHEN isnan("Stock_Quantity") THEN NULL ELSE "Stock_Quantity" END AS x1,
  CASE WHEN isnan("Reorder_Level") THEN NULL ELSE "Reorder_Level" END AS x2,
  CASE WHEN isnan("Unit_Price") THEN NULL ELSE "Unit_Price" END AS x3,
  CASE WHEN isnan("Sales_Volume") THEN NULL ELSE "Sales_Volume" END AS x4,
  CASE WHEN isnan("Turnover_Rate") THEN NULL ELSE "Turnover_Rate" END AS x5
  FROM stock_measures),
k AS (SELECT count(*) AS n, count(*) FILTER (WHERE x1 IS NULL) AS n1, count(*) FILTER (WHERE x2 IS NULL) AS n2, count(*) FILTER (WHERE x3 IS NULL) AS n3, count(*) FILTER (WHERE x4 IS NULL) AS n4, count(*) FILTER (WHERE x5 IS NULL) AS n5 FROM m0),
f AS (SELECT n1 * 100 > 5 * n AS f1, n2 * 100 > 5 * n AS f2, n3 * 100 > 5 * n AS f3, n4 * 100 > 5 * n AS f4, n5 * 100 > 5 * n AS f5 FROM k),
cells AS (SELECT r.row_no, 1 AS j FROM m0 r, f WHERE f.f1 AND r.x1 IS NULL
  UNION ALL SELECT r.row_no, 2 AS j FROM m0 r, f WHERE f.f2 AND r.x2 IS NULL
  UNION ALL SELECT r.row_no, 3 AS j FROM m0 r, f WHERE f.f3 AND r.x3 IS NULL
  UNION ALL SELECT r.row_no, 4 AS j FROM m0 r, f WHERE f.f4 AND r.x4 IS NULL
  UNION ALL SELECT r.row_no, 5 AS j FROM m0 r, f WHERE f.f5 AND r.x5 IS NULL),
pairs AS (
  SELECT c.row_no, c.j, d.row_no AS drow, CASE c.j WHEN 1 THEN d.x1 WHEN 2 THEN d.x2 WHEN 3 THEN d.x3 WHEN 4 THEN d.x4 WHEN 5 THEN d.x5 END AS dval,
    CASE WHEN (f.f1 AND c.j <> 1 AND r.x1 IS NOT NULL AND d.x1 IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (f.f2 AND c.j <> 2 AND r.x2 IS NOT NULL AND d.x2 IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (f.f3 AND c.j <> 3 AND r.x3 IS NOT NULL AND d.x3 IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (f.f4 AND c.j <> 4 AND r.x4 IS NOT NULL AND d.x4 IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (f.f5 AND c.j <> 5 AND r.x5 IS NOT NULL AND d.x5 IS NOT NULL) THEN 1 ELSE 0 END AS p,
    CASE WHEN (f.f1 AND c.j <> 1 AND r.x1 IS NOT NULL AND d.x1 IS NOT NULL) THEN (r.x1::DECIMAL(38,10) - d.x1::DECIMAL(38,10)) * (r.x1::DECIMAL(38,10) - d.x1::DECIMAL(38,10)) ELSE 0 END + CASE WHEN (f.f2 AND c.j <> 2 AND r.x2 IS NOT NULL AND d.x2 IS NOT NULL) THEN (r.x2::DECIMAL(38,10) - d.x2::DECIMAL(38,10)) * (r.x2::DECIMAL(38,10) - d.x2::DECIMAL(38,10)) ELSE 0 END + CASE WHEN (f.f3 AND c.j <> 3 AND r.x3 IS NOT NULL AND d.x3 IS NOT NULL) THEN (r.x3::DECIMAL(38,10) - d.x3::DECIMAL(38,10)) * (r.x3::DECIMAL(38,10) - d.x3::DECIMAL(38,10)) ELSE 0 END + CASE WHEN (f.f4 AND c.j <> 4 AND r.x4 IS NOT NULL AND d.x4 IS NOT NULL) THEN (r.x4::DECIMAL(38,10) - d.x4::DECIMAL(38,10)) * (r.x4::DECIMAL(38,10) - d.x4::DECIMAL(38,10)) ELSE 0 END + CASE WHEN (f.f5 AND c.j <> 5 AND r.x5 IS NOT NULL AND d.x5 IS NOT NULL) THEN (r.x5::DECIMAL(38,10) - d.x5::DECIMAL(38,10)) * (r.x5::DECIMAL(38,10) - d.x5::DECIMAL(38,10)) ELSE 0 END AS s
  FROM cells c JOIN m0 r ON r.row_no = c.row_no CROSS JOIN f
  JOIN m0 d ON CASE c.j WHEN 1 THEN d.x1 WHEN 2 THEN d.x2 WHEN 3 THEN d.x3 WHEN 4 THEN d.x4 WHEN 5 THEN d.x5 END IS NOT NULL),
ranked AS (SELECT row_no, j, dval, row_number() OVER (PARTITION BY row_no, j ORDER BY s * (60 // p), drow) AS rk
           FROM pairs WHERE p > 0),
fills AS (SELECT row_no, j, avg(dval) AS fill FROM ranked WHERE rk <= 10 GROUP BY row_no, j),
means AS (SELECT avg(x1) AS a1, avg(x2) AS a2, avg(x3) AS a3, avg(x4) AS a4, avg(x5) AS a5 FROM m0)
SELECT s.row_no, s.Product_ID, s.Catagory,
  CASE WHEN f.f1 AND m0.x1 IS NULL THEN coalesce(fl1.fill, means.a1) ELSE s."Stock_Quantity" END AS "Stock_Quantity",
  CASE WHEN f.f2 AND m0.x2 IS NULL THEN coalesce(fl2.fill, means.a2) ELSE s."Reorder_Level" END AS "Reorder_Level",
  CASE WHEN f.f3 AND m0.x3 IS NULL THEN coalesce(fl3.fill, means.a3) ELSE s."Unit_Price" END AS "Unit_Price",
  CASE WHEN f.f4 AND m0.x4 IS NULL THEN coalesce(fl4.fill, means.a4) ELSE s."Sales_Volume" END AS "Sales_Volume",
  CASE WHEN f.f5 AND m0.x5 IS NULL THEN coalesce(fl5.fill, means.a5) ELSE s."Turnover_Rate" END AS "Turnover_Rate"
FROM stock_measures s JOIN m0 ON m0.row_no = s.row_no CROSS JOIN f CROSS JOIN means
LEFT JOIN fills fl1 ON fl1.row_no = m0.row_no AND fl1.j = 1
LEFT JOIN fills fl2 ON fl2.row_no = m0.row_no AND fl2.j = 2
LEFT JOIN fills fl3 ON fl3.row_no = m0.row_no AND fl3.j = 3
LEFT JOIN fills fl4 ON fl4.row_no = m0.row_no AND fl4.j = 4
LEFT JOIN fills fl5 ON fl5.row_no = m0.row_no AND fl5.j = 5
