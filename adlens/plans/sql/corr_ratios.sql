-- Pearson correlation of every ordered pair of ratios over rows where both are present.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s)
SELECT 'CPC' AS x, 'CPC' AS y, count(CPC) AS n, CASE WHEN count(CPC) >= 2 AND stddev_samp(CPC) > 0 THEN 1.0 END AS r FROM r
UNION ALL SELECT 'CPC' AS x, 'CTR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CPC) > 0 AND var_samp(CTR) > 0 THEN greatest(-1.0, least(1.0, corr(CPC, CTR))) END AS r FROM r WHERE CPC IS NOT NULL AND CTR IS NOT NULL
UNION ALL SELECT 'CPC' AS x, 'TCR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CPC) > 0 AND var_samp(TCR) > 0 THEN greatest(-1.0, least(1.0, corr(CPC, TCR))) END AS r FROM r WHERE CPC IS NOT NULL AND TCR IS NOT NULL
UNION ALL SELECT 'CPC' AS x, 'ACR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CPC) > 0 AND var_samp(ACR) > 0 THEN greatest(-1.0, least(1.0, corr(CPC, ACR))) END AS r FROM r WHERE CPC IS NOT NULL AND ACR IS NOT NULL
UNION ALL SELECT 'CPC' AS x, 'AR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CPC) > 0 AND var_samp(AR) > 0 THEN greatest(-1.0, least(1.0, corr(CPC, AR))) END AS r FROM r WHERE CPC IS NOT NULL AND AR IS NOT NULL
UNION ALL SELECT 'CTR' AS x, 'CPC' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CPC) > 0 AND var_samp(CTR) > 0 THEN greatest(-1.0, least(1.0, corr(CPC, CTR))) END AS r FROM r WHERE CTR IS NOT NULL AND CPC IS NOT NULL
UNION ALL SELECT 'CTR' AS x, 'CTR' AS y, count(CTR) AS n, CASE WHEN count(CTR) >= 2 AND stddev_samp(CTR) > 0 THEN 1.0 END AS r FROM r
UNION ALL SELECT 'CTR' AS x, 'TCR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CTR) > 0 AND var_samp(TCR) > 0 THEN greatest(-1.0, least(1.0, corr(CTR, TCR))) END AS r FROM r WHERE CTR IS NOT NULL AND TCR IS NOT NULL
UNION ALL SELECT 'CTR' AS x, 'ACR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CTR) > 0 AND var_samp(ACR) > 0 THEN greatest(-1.0, least(1.0, corr(CTR, ACR))) END AS r FROM r WHERE CTR IS NOT NULL AND ACR IS NOT NULL
UNION ALL SELECT 'CTR' AS x, 'AR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CTR) > 0 AND var_samp(AR) > 0 THEN greatest(-1.0, least(1.0, corr(CTR, AR))) END AS r FROM r WHERE CTR IS NOT NULL AND AR IS NOT NULL
UNION ALL SELECT 'TCR' AS x, 'CPC' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CPC) > 0 AND var_samp(TCR) > 0 THEN greatest(-1.0, least(1.0, corr(CPC, TCR))) END AS r FROM r WHERE TCR IS NOT NULL AND CPC IS NOT NULL
UNION ALL SELECT 'TCR' AS x, 'CTR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CTR) > 0 AND var_samp(TCR) > 0 THEN greatest(-1.0, least(1.0, corr(CTR, TCR))) END AS r FROM r WHERE TCR IS NOT NULL AND CTR IS NOT NULL
UNION ALL SELECT 'TCR' AS x, 'TCR' AS y, count(TCR) AS n, CASE WHEN count(TCR) >= 2 AND stddev_samp(TCR) > 0 THEN 1.0 END AS r FROM r
UNION ALL SELECT 'TCR' AS x, 'ACR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(TCR) > 0 AND var_samp(ACR) > 0 THEN greatest(-1.0, least(1.0, corr(TCR, ACR))) END AS r FROM r WHERE TCR IS NOT NULL AND ACR IS NOT NULL
UNION ALL SELECT 'TCR' AS x, 'AR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(TCR) > 0 AND var_samp(AR) > 0 THEN greatest(-1.0, least(1.0, corr(TCR, AR))) END AS r FROM r WHERE TCR IS NOT NULL AND AR IS NOT NULL
UNION ALL SELECT 'ACR' AS x, 'CPC' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CPC) > 0 AND var_samp(ACR) > 0 THEN greatest(-1.0, least(1.0, corr(CPC, ACR))) END AS r FROM r WHERE ACR IS NOT NULL AND CPC IS NOT NULL
UNION ALL SELECT 'ACR' AS x, 'CTR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CTR) > 0 AND var_samp(ACR) > 0 THEN greatest(-1.0, least(1.0, corr(CTR, ACR))) END AS r FROM r WHERE ACR IS NOT NULL AND CTR IS NOT NULL
UNION ALL SELECT 'ACR' AS x, 'TCR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(TCR) > 0 AND var_samp(ACR) > 0 THEN greatest(-1.0, least(1.0, corr(TCR, ACR))) END AS r FROM r WHERE ACR IS NOT NULL AND TCR IS NOT NULL
UNION ALL SELECT 'ACR' AS x, 'ACR' AS y, count(ACR) AS n, CASE WHEN count(ACR) >= 2 AND stddev_samp(ACR) > 0 THEN 1.0 END AS r FROM r
UNION ALL SELECT 'ACR' AS x, 'AR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(ACR) > 0 AND var_samp(AR) > 0 THEN greatest(-1.0, least(1.0, corr(ACR, AR))) END AS r FROM r WHERE ACR IS NOT NULL AND AR IS NOT NULL
UNION ALL SELECT 'AR' AS x, 'CPC' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CPC) > 0 AND var_samp(AR) > 0 THEN greatest(-1.0, least(1.0, corr(CPC, AR))) END AS r FROM r WHERE AR IS NOT NULL AND CPC IS NOT NULL
UNION ALL SELECT 'AR' AS x, 'CTR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(CTR) > 0 AND var_samp(AR) > 0 THEN greatest(-1.0, least(1.0, corr(CTR, AR))) END AS r FROM r WHERE AR IS NOT NULL AND CTR IS NOT NULL
UNION ALL SELECT 'AR' AS x, 'TCR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(TCR) > 0 AND var_samp(AR) > 0 THEN greatest(-1.0, least(1.0, corr(TCR, AR))) END AS r FROM r WHERE AR IS NOT NULL AND TCR IS NOT NULL
UNION ALL SELECT 'AR' AS x, 'ACR' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(ACR) > 0 AND var_samp(AR) > 0 THEN greatest(-1.0, least(1.0, corr(ACR, AR))) END AS r FROM r WHERE AR IS NOT NULL AND ACR IS NOT NULL
UNION ALL SELECT 'AR' AS x, 'AR' AS y, count(AR) AS n, CASE WHEN count(AR) >= 2 AND stddev_samp(AR) > 0 THEN 1.0 END AS r FROM r
