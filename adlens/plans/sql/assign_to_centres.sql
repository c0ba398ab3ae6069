-- Ads with a click-through rate labelled with the nearer of centres (0.5, 0.5) and (2, 2) on
-- (CPC / s_cpc, CTR / s_ctr), ties to the lower number.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s),
i AS (SELECT * FROM r WHERE CTR IS NOT NULL),
sc AS (SELECT stddev_samp(CPC) AS s_cpc, stddev_samp(CTR) AS s_ctr FROM i),
d AS (SELECT i.*, (CPC / s_cpc - 0.5) * (CPC / s_cpc - 0.5) + (CTR / s_ctr - 0.5) * (CTR / s_ctr - 0.5) AS d0,
             (CPC / s_cpc - 2.0) * (CPC / s_cpc - 2.0) + (CTR / s_ctr - 2.0) * (CTR / s_ctr - 2.0) AS d1
      FROM i, sc),
lab AS (SELECT *, CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS cluster, least(d0, d1) AS distance FROM d)
SELECT ad_id, cluster, distance FROM lab
