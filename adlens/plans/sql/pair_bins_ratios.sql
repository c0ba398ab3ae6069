-- 20x20 bin counts for every unordered pair of ratios.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s),
cells AS (
SELECT 'CPC' AS x, 'CTR' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((CPC - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((CTR - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(CPC) AS xl, (max(CPC) - min(CPC)) / 20.0 AS xw, min(CTR) AS yl, (max(CTR) - min(CTR)) / 20.0 AS yw
           FROM r WHERE CPC IS NOT NULL AND CTR IS NOT NULL) AS b
  WHERE CPC IS NOT NULL AND CTR IS NOT NULL
  UNION ALL SELECT 'CPC' AS x, 'TCR' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((CPC - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((TCR - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(CPC) AS xl, (max(CPC) - min(CPC)) / 20.0 AS xw, min(TCR) AS yl, (max(TCR) - min(TCR)) / 20.0 AS yw
           FROM r WHERE CPC IS NOT NULL AND TCR IS NOT NULL) AS b
  WHERE CPC IS NOT NULL AND TCR IS NOT NULL
  UNION ALL SELECT 'CPC' AS x, 'ACR' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((CPC - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((ACR - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(CPC) AS xl, (max(CPC) - min(CPC)) / 20.0 AS xw, min(ACR) AS yl, (max(ACR) - min(ACR)) / 20.0 AS yw
           FROM r WHERE CPC IS NOT NULL AND ACR IS NOT NULL) AS b
  WHERE CPC IS NOT NULL AND ACR IS NOT NULL
  UNION ALL SELECT 'CPC' AS x, 'AR' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((CPC - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((AR - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(CPC) AS xl, (max(CPC) - min(CPC)) / 20.0 AS xw, min(AR) AS yl, (max(AR) - min(AR)) / 20.0 AS yw
           FROM r WHERE CPC IS NOT NULL AND AR IS NOT NULL) AS b
  WHERE CPC IS NOT NULL AND AR IS NOT NULL
  UNION ALL SELECT 'CTR' AS x, 'TCR' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((CTR - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((TCR - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(CTR) AS xl, (max(CTR) - min(CTR)) / 20.0 AS xw, min(TCR) AS yl, (max(TCR) - min(TCR)) / 20.0 AS yw
           FROM r WHERE CTR IS NOT NULL AND TCR IS NOT NULL) AS b
  WHERE CTR IS NOT NULL AND TCR IS NOT NULL
  UNION ALL SELECT 'CTR' AS x, 'ACR' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((CTR - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((ACR - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(CTR) AS xl, (max(CTR) - min(CTR)) / 20.0 AS xw, min(ACR) AS yl, (max(ACR) - min(ACR)) / 20.0 AS yw
           FROM r WHERE CTR IS NOT NULL AND ACR IS NOT NULL) AS b
  WHERE CTR IS NOT NULL AND ACR IS NOT NULL
  UNION ALL SELECT 'CTR' AS x, 'AR' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((CTR - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((AR - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(CTR) AS xl, (max(CTR) - min(CTR)) / 20.0 AS xw, min(AR) AS yl, (max(AR) - min(AR)) / 20.0 AS yw
           FROM r WHERE CTR IS NOT NULL AND AR IS NOT NULL) AS b
  WHERE CTR IS NOT NULL AND AR IS NOT NULL
  UNION ALL SELECT 'TCR' AS x, 'ACR' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((TCR - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((ACR - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(TCR) AS xl, (max(TCR) - min(TCR)) / 20.0 AS xw, min(ACR) AS yl, (max(ACR) - min(ACR)) / 20.0 AS yw
           FROM r WHERE TCR IS NOT NULL AND ACR IS NOT NULL) AS b
  WHERE TCR IS NOT NULL AND ACR IS NOT NULL
  UNION ALL SELECT 'TCR' AS x, 'AR' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((TCR - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((AR - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(TCR) AS xl, (max(TCR) - min(TCR)) / 20.0 AS xw, min(AR) AS yl, (max(AR) - min(AR)) / 20.0 AS yw
           FROM r WHERE TCR IS NOT NULL AND AR IS NOT NULL) AS b
  WHERE TCR IS NOT NULL AND AR IS NOT NULL
  UNION ALL SELECT 'ACR' AS x, 'AR' AS y,
    (CASE WHEN b.xw > 0 THEN least(floor((ACR - b.xl) / b.xw), 19) ELSE 0 END)::INTEGER AS x_bin,
    (CASE WHEN b.yw > 0 THEN least(floor((AR - b.yl) / b.yw), 19) ELSE 0 END)::INTEGER AS y_bin
  FROM r, (SELECT min(ACR) AS xl, (max(ACR) - min(ACR)) / 20.0 AS xw, min(AR) AS yl, (max(AR) - min(AR)) / 20.0 AS yw
           FROM r WHERE ACR IS NOT NULL AND AR IS NOT NULL) AS b
  WHERE ACR IS NOT NULL AND AR IS NOT NULL)
SELECT x, y, x_bin, y_bin, count(*) AS rows FROM cells GROUP BY x, y, x_bin, y_bin
