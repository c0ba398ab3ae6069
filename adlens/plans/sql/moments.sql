-- Count, mean and sample variance of each metric and ratio.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s)
SELECT 'Impressions' AS column_name, count(Impressions::DOUBLE) AS n, avg(Impressions::DOUBLE) AS mean, var_samp(Impressions::DOUBLE) AS variance FROM r
UNION ALL SELECT 'Clicks' AS column_name, count(Clicks::DOUBLE) AS n, avg(Clicks::DOUBLE) AS mean, var_samp(Clicks::DOUBLE) AS variance FROM r
UNION ALL SELECT 'Spent' AS column_name, count(sp) AS n, avg(sp) AS mean, var_samp(sp) AS variance FROM r
UNION ALL SELECT 'Total_Conversion' AS column_name, count(Total_Conversion::DOUBLE) AS n, avg(Total_Conversion::DOUBLE) AS mean, var_samp(Total_Conversion::DOUBLE) AS variance FROM r
UNION ALL SELECT 'Approved_Conversion' AS column_name, count(Approved_Conversion::DOUBLE) AS n, avg(Approved_Conversion::DOUBLE) AS mean, var_samp(Approved_Conversion::DOUBLE) AS variance FROM r
UNION ALL SELECT 'CPC' AS column_name, count(CPC) AS n, avg(CPC) AS mean, var_samp(CPC) AS variance FROM r
UNION ALL SELECT 'CTR' AS column_name, count(CTR) AS n, avg(CTR) AS mean, var_samp(CTR) AS variance FROM r
UNION ALL SELECT 'TCR' AS column_name, count(TCR) AS n, avg(TCR) AS mean, var_samp(TCR) AS variance FROM r
UNION ALL SELECT 'ACR' AS column_name, count(ACR) AS n, avg(ACR) AS mean, var_samp(ACR) AS variance FROM r
UNION ALL SELECT 'AR' AS column_name, count(AR) AS n, avg(AR) AS mean, var_samp(AR) AS variance FROM r
