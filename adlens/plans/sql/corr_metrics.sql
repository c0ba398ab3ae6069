-- Pearson correlation of every ordered pair of funnel metrics over rows where both are present.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s)
SELECT 'Impressions' AS x, 'Impressions' AS y, count(Impressions::DOUBLE) AS n, CASE WHEN count(Impressions::DOUBLE) >= 2 AND stddev_samp(Impressions::DOUBLE) > 0 THEN 1.0 END AS r FROM r
UNION ALL SELECT 'Impressions' AS x, 'Clicks' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Impressions::DOUBLE) > 0 AND var_samp(Clicks::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Impressions::DOUBLE, Clicks::DOUBLE))) END AS r FROM r WHERE Impressions::DOUBLE IS NOT NULL AND Clicks::DOUBLE IS NOT NULL
UNION ALL SELECT 'Impressions' AS x, 'Spent' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Impressions::DOUBLE) > 0 AND var_samp(sp) > 0 THEN greatest(-1.0, least(1.0, corr(Impressions::DOUBLE, sp))) END AS r FROM r WHERE Impressions::DOUBLE IS NOT NULL AND sp IS NOT NULL
UNION ALL SELECT 'Impressions' AS x, 'Total_Conversion' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Impressions::DOUBLE) > 0 AND var_samp(Total_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Impressions::DOUBLE, Total_Conversion::DOUBLE))) END AS r FROM r WHERE Impressions::DOUBLE IS NOT NULL AND Total_Conversion::DOUBLE IS NOT NULL
UNION ALL SELECT 'Impressions' AS x, 'Approved_Conversion' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Impressions::DOUBLE) > 0 AND var_samp(Approved_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Impressions::DOUBLE, Approved_Conversion::DOUBLE))) END AS r FROM r WHERE Impressions::DOUBLE IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL
UNION ALL SELECT 'Clicks' AS x, 'Impressions' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Impressions::DOUBLE) > 0 AND var_samp(Clicks::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Impressions::DOUBLE, Clicks::DOUBLE))) END AS r FROM r WHERE Clicks::DOUBLE IS NOT NULL AND Impressions::DOUBLE IS NOT NULL
UNION ALL SELECT 'Clicks' AS x, 'Clicks' AS y, count(Clicks::DOUBLE) AS n, CASE WHEN count(Clicks::DOUBLE) >= 2 AND stddev_samp(Clicks::DOUBLE) > 0 THEN 1.0 END AS r FROM r
UNION ALL SELECT 'Clicks' AS x, 'Spent' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Clicks::DOUBLE) > 0 AND var_samp(sp) > 0 THEN greatest(-1.0, least(1.0, corr(Clicks::DOUBLE, sp))) END AS r FROM r WHERE Clicks::DOUBLE IS NOT NULL AND sp IS NOT NULL
UNION ALL SELECT 'Clicks' AS x, 'Total_Conversion' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Clicks::DOUBLE) > 0 AND var_samp(Total_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Clicks::DOUBLE, Total_Conversion::DOUBLE))) END AS r FROM r WHERE Clicks::DOUBLE IS NOT NULL AND Total_Conversion::DOUBLE IS NOT NULL
UNION ALL SELECT 'Clicks' AS x, 'Approved_Conversion' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Clicks::DOUBLE) > 0 AND var_samp(Approved_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Clicks::DOUBLE, Approved_Conversion::DOUBLE))) END AS r FROM r WHERE Clicks::DOUBLE IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL
UNION ALL SELECT 'Spent' AS x, 'Impressions' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Impressions::DOUBLE) > 0 AND var_samp(sp) > 0 THEN greatest(-1.0, least(1.0, corr(Impressions::DOUBLE, sp))) END AS r FROM r WHERE sp IS NOT NULL AND Impressions::DOUBLE IS NOT NULL
UNION ALL SELECT 'Spent' AS x, 'Clicks' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Clicks::DOUBLE) > 0 AND var_samp(sp) > 0 THEN greatest(-1.0, least(1.0, corr(Clicks::DOUBLE, sp))) END AS r FROM r WHERE sp IS NOT NULL AND Clicks::DOUBLE IS NOT NULL
UNION ALL SELECT 'Spent' AS x, 'Spent' AS y, count(sp) AS n, CASE WHEN count(sp) >= 2 AND stddev_samp(sp) > 0 THEN 1.0 END AS r FROM r
UNION ALL SELECT 'Spent' AS x, 'Total_Conversion' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(sp) > 0 AND var_samp(Total_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(sp, Total_Conversion::DOUBLE))) END AS r FROM r WHERE sp IS NOT NULL AND Total_Conversion::DOUBLE IS NOT NULL
UNION ALL SELECT 'Spent' AS x, 'Approved_Conversion' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(sp) > 0 AND var_samp(Approved_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(sp, Approved_Conversion::DOUBLE))) END AS r FROM r WHERE sp IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL
UNION ALL SELECT 'Total_Conversion' AS x, 'Impressions' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Impressions::DOUBLE) > 0 AND var_samp(Total_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Impressions::DOUBLE, Total_Conversion::DOUBLE))) END AS r FROM r WHERE Total_Conversion::DOUBLE IS NOT NULL AND Impressions::DOUBLE IS NOT NULL
UNION ALL SELECT 'Total_Conversion' AS x, 'Clicks' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Clicks::DOUBLE) > 0 AND var_samp(Total_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Clicks::DOUBLE, Total_Conversion::DOUBLE))) END AS r FROM r WHERE Total_Conversion::DOUBLE IS NOT NULL AND Clicks::DOUBLE IS NOT NULL
UNION ALL SELECT 'Total_Conversion' AS x, 'Spent' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(sp) > 0 AND var_samp(Total_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(sp, Total_Conversion::DOUBLE))) END AS r FROM r WHERE Total_Conversion::DOUBLE IS NOT NULL AND sp IS NOT NULL
UNION ALL SELECT 'Total_Conversion' AS x, 'Total_Conversion' AS y, count(Total_Conversion::DOUBLE) AS n, CASE WHEN count(Total_Conversion::DOUBLE) >= 2 AND stddev_samp(Total_Conversion::DOUBLE) > 0 THEN 1.0 END AS r FROM r
UNION ALL SELECT 'Total_Conversion' AS x, 'Approved_Conversion' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Total_Conversion::DOUBLE) > 0 AND var_samp(Approved_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Total_Conversion::DOUBLE, Approved_Conversion::DOUBLE))) END AS r FROM r WHERE Total_Conversion::DOUBLE IS NOT NULL AND Approved_Conversion::DOUBLE IS NOT NULL
UNION ALL SELECT 'Approved_Conversion' AS x, 'Impressions' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Impressions::DOUBLE) > 0 AND var_samp(Approved_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Impressions::DOUBLE, Approved_Conversion::DOUBLE))) END AS r FROM r WHERE Approved_Conversion::DOUBLE IS NOT NULL AND Impressions::DOUBLE IS NOT NULL
UNION ALL SELECT 'Approved_Conversion' AS x, 'Clicks' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Clicks::DOUBLE) > 0 AND var_samp(Approved_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Clicks::DOUBLE, Approved_Conversion::DOUBLE))) END AS r FROM r WHERE Approved_Conversion::DOUBLE IS NOT NULL AND Clicks::DOUBLE IS NOT NULL
UNION ALL SELECT 'Approved_Conversion' AS x, 'Spent' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(sp) > 0 AND var_samp(Approved_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(sp, Approved_Conversion::DOUBLE))) END AS r FROM r WHERE Approved_Conversion::DOUBLE IS NOT NULL AND sp IS NOT NULL
UNION ALL SELECT 'Approved_Conversion' AS x, 'Total_Conversion' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_samp(Total_Conversion::DOUBLE) > 0 AND var_samp(Approved_Conversion::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, corr(Total_Conversion::DOUBLE, Approved_Conversion::DOUBLE))) END AS r FROM r WHERE Approved_Conversion::DOUBLE IS NOT NULL AND Total_Conversion::DOUBLE IS NOT NULL
UNION ALL SELECT 'Approved_Conversion' AS x, 'Approved_Conversion' AS y, count(Approved_Conversion::DOUBLE) AS n, CASE WHEN count(Approved_Conversion::DOUBLE) >= 2 AND stddev_samp(Approved_Conversion::DOUBLE) > 0 THEN 1.0 END AS r FROM r
