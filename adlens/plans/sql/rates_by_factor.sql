-- Rows and mean enquiry and sale rates per age, gender and interest level.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s)
SELECT 'age' AS factor, age AS level, count(*) AS rows, avg(TCR) AS avg_TCR, avg(ACR) AS avg_ACR FROM r GROUP BY 2
UNION ALL SELECT 'gender', gender, count(*), avg(TCR), avg(ACR) FROM r GROUP BY 2
UNION ALL SELECT 'interest', interest::VARCHAR, count(*), avg(TCR), avg(ACR) FROM r GROUP BY 2
