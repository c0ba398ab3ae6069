-- Size, mean and range of each ratio per interest code.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s)
SELECT interest, 'CPC' AS ratio, count(CPC) AS n, avg(CPC) AS mean, min(CPC) AS min, max(CPC) AS max FROM r GROUP BY interest
UNION ALL SELECT interest, 'CTR' AS ratio, count(CTR) AS n, avg(CTR) AS mean, min(CTR) AS min, max(CTR) AS max FROM r GROUP BY interest
UNION ALL SELECT interest, 'TCR' AS ratio, count(TCR) AS n, avg(TCR) AS mean, min(TCR) AS min, max(TCR) AS max FROM r GROUP BY interest
UNION ALL SELECT interest, 'ACR' AS ratio, count(ACR) AS n, avg(ACR) AS mean, min(ACR) AS min, max(ACR) AS max FROM r GROUP BY interest
UNION ALL SELECT interest, 'AR' AS ratio, count(AR) AS n, avg(AR) AS mean, min(AR) AS min, max(AR) AS max FROM r GROUP BY interest
