-- Mean of each ratio per audience setting.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s)
SELECT xyz_campaign_id, fb_campaign_id, age, gender, interest, count(*) AS rows,
       avg(CPC) AS CPC, avg(CTR) AS CTR, avg(TCR) AS TCR, avg(ACR) AS ACR, avg(AR) AS AR
FROM r GROUP BY xyz_campaign_id, fb_campaign_id, age, gender, interest
