-- 20x20 bin counts for every unordered pair of funnel metrics.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s),
cells AS (
SELECT 'Impressions' AS x, 'Clicks' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((Impressions::DOUBLE - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((Clicks::DOUBLE - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(Impressions::DOUBLE) AS xl, (max(Impressions::DOUBLE) - min(Impressions::DOUBLE)) / 20.0 AS xw, min(Clicks::DOUBLE) AS yl, (max(Clicks::DOUBLE) - min(Clicks::DOUBLE)) / 20.0 AS yw
           FROM r WHERE Impressions::DOUBLE IS NOT NULL AND Clicks::DOUBLE IS NOT NULL) AS b
  WHERE Impressions::DOUBLE IS NOT NULL AND Clicks::DOUBLE IS NOT NULL
  UNION ALL SELECT 'Impressions' AS x, 'Spent' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((Impressions::DOUBLE - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((sp - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(Impressions::DOUBLE) AS xl, (max(Impressions::DOUBLE) - min(Impressions::DOUBLE)) / 20.0 AS xw, min(sp) AS yl, (max(sp) - min(sp)) / 20.0 AS yw
           FROM r WHERE Impressions::DOUBLE IS NOT NULL AND sp IS NOT NULL) AS b
  WHERE Impressions::DOUBLE IS NOT NULL AND sp IS NOT NULL
  UNION ALL SELECT 'Impressions' AS x, 'Total_Conversion' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((Impressions::DOUBLE - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((Total_Conversion::DOUBLE - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(Impressions::DOUBLE) AS xl, (max(Impressions::DOUBLE) - min(Impressions::DOUBLE)) / 20.0 AS xw, min(Total_Conversion::DOUBLE) AS yl, (max(Total_Conversion::DOUBLE) - min(Total_Conversion::DOUBLE)) / 20.0 AS yw
           FROM r WHERE Impressions::DOUBLE IS NOT NULL AND Total_Conversion::DOUBLE IS NOT NULL) AS b
  WHERE Impressions::DOUBLE IS NOT NULL AND Total_Conversion::DOUBLE IS NOT NULL
  UNION ALL SELECT 'Impressions' AS x, 'Approved_Conversion' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((Impressions::DOUBLE - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((Approved_Conversion::DOUBLE - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(Impressions::DOUBLE) AS xl, (max(Impressions::DOUBLE) - min(Impressions::DOUBLE)) / 20.0 AS xw, min(Approved_Conversion::DOUBLE) AS yl, (max(Approved_Conversion::DOUBLE) - min(Approved_Conversion::DOUBLE)) / 20.0 AS yw
           FROM r WHERE Impressions::DOUBLE IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL) AS b
  WHERE Impressions::DOUBLE IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL
  UNION ALL SELECT 'Clicks' AS x, 'Spent' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((Clicks::DOUBLE - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((sp - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(Clicks::DOUBLE) AS xl, (max(Clicks::DOUBLE) - min(Clicks::DOUBLE)) / 20.0 AS xw, min(sp) AS yl, (max(sp) - min(sp)) / 20.0 AS yw
           FROM r WHERE Clicks::DOUBLE IS NOT NULL AND sp IS NOT NULL) AS b
  WHERE Clicks::DOUBLE IS NOT NULL AND sp IS NOT NULL
  UNION ALL SELECT 'Clicks' AS x, 'Total_Conversion' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((Clicks::DOUBLE - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((Total_Conversion::DOUBLE - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(Clicks::DOUBLE) AS xl, (max(Clicks::DOUBLE) - min(Clicks::DOUBLE)) / 20.0 AS xw, min(Total_Conversion::DOUBLE) AS yl, (max(Total_Conversion::DOUBLE) - min(Total_Conversion::DOUBLE)) / 20.0 AS yw
           FROM r WHERE Clicks::DOUBLE IS NOT NULL AND Total_Conversion::DOUBLE IS NOT NULL) AS b
  WHERE Clicks::DOUBLE IS NOT NULL AND Total_Conversion::DOUBLE IS NOT NULL
  UNION ALL SELECT 'Clicks' AS x, 'Approved_Conversion' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((Clicks::DOUBLE - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((Approved_Conversion::DOUBLE - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(Clicks::DOUBLE) AS xl, (max(Clicks::DOUBLE) - min(Clicks::DOUBLE)) / 20.0 AS xw, min(Approved_Conversion::DOUBLE) AS yl, (max(Approved_Conversion::DOUBLE) - min(Approved_Conversion::DOUBLE)) / 20.0 AS yw
           FROM r WHERE Clicks::DOUBLE IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL) AS b
  WHERE Clicks::DOUBLE IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL
  UNION ALL SELECT 'Spent' AS x, 'Total_Conversion' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((sp - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((Total_Conversion::DOUBLE - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(sp) AS xl, (max(sp) - min(sp)) / 20.0 AS xw, min(Total_Conversion::DOUBLE) AS yl, (max(Total_Conversion::DOUBLE) - min(Total_Conversion::DOUBLE)) / 20.0 AS yw
           FROM r WHERE sp IS NOT NULL AND Total_Conversion::DOUBLE IS NOT NULL) AS b
  WHERE sp IS NOT NULL AND Total_Conversion::DOUBLE IS NOT NULL
  UNION ALL SELECT 'Spent' AS x, 'Approved_Conversion' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((sp - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((Approved_Conversion::DOUBLE - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(sp) AS xl, (max(sp) - min(sp)) / 20.0 AS xw, min(Approved_Conversion::DOUBLE) AS yl, (max(Approved_Conversion::DOUBLE) - min(Approved_Conversion::DOUBLE)) / 20.0 AS yw
           FROM r WHERE sp IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL) AS b
  WHERE sp IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL
  UNION ALL SELECT 'Total_Conversion' AS x, 'Approved_Conversion' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((Total_Conversion::DOUBLE - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((Approved_Conversion::DOUBLE - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(Total_Conversion::DOUBLE) AS xl, (max(Total_Conversion::DOUBLE) - min(Total_Conversion::DOUBLE)) / 20.0 AS xw, min(Approved_Conversion::DOUBLE) AS yl, (max(Approved_Conversion::DOUBLE) - min(Approved_Conversion::DOUBLE)) / 20.0 AS yw
           FROM r WHERE Total_Conversion::DOUBLE IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL) AS b
  WHERE Total_Conversion::DOUBLE IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL)
SELECT x, y, x_bin, y_bin, count(*) AS rows FROM cells GROUP BY x, y, x_bin, y_bin
