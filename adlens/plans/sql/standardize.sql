-- CPC and CTR of rows with a click-through rate, divided by their sample deviation.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s),
i AS (SELECT * FROM r WHERE CTR IS NOT NULL),
s AS (SELECT stddev_samp(CPC) AS s_cpc, stddev_samp(CTR) AS s_ctr FROM i)
SELECT ad_id, CASE WHEN s_cpc > 0 THEN CPC / s_cpc END AS cpc_scaled,
       CASE WHEN s_ctr > 0 THEN CTR / s_ctr END AS ctr_scaled
FROM i, s
