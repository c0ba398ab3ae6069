-- Count, mean, sample deviation, extremes and linear quartiles of every numeric column.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s)
SELECT 'ad_id' AS column_name, count(ad_id::DOUBLE) AS n, avg(ad_id::DOUBLE) AS mean, stddev_samp(ad_id::DOUBLE) AS stddev, min(ad_id::DOUBLE) AS min, quantile_cont(ad_id::DOUBLE, 0.25) AS p25, quantile_cont(ad_id::DOUBLE, 0.5) AS p50, quantile_cont(ad_id::DOUBLE, 0.75) AS p75, max(ad_id::DOUBLE) AS max FROM r
UNION ALL SELECT 'xyz_campaign_id' AS column_name, count(xyz_campaign_id::DOUBLE) AS n, avg(xyz_campaign_id::DOUBLE) AS mean, stddev_samp(xyz_campaign_id::DOUBLE) AS stddev, min(xyz_campaign_id::DOUBLE) AS min, quantile_cont(xyz_campaign_id::DOUBLE, 0.25) AS p25, quantile_cont(xyz_campaign_id::DOUBLE, 0.5) AS p50, quantile_cont(xyz_campaign_id::DOUBLE, 0.75) AS p75, max(xyz_campaign_id::DOUBLE) AS max FROM r
UNION ALL SELECT 'fb_campaign_id' AS column_name, count(fb_campaign_id::DOUBLE) AS n, avg(fb_campaign_id::DOUBLE) AS mean, stddev_samp(fb_campaign_id::DOUBLE) AS stddev, min(fb_campaign_id::DOUBLE) AS min, quantile_cont(fb_campaign_id::DOUBLE, 0.25) AS p25, quantile_cont(fb_campaign_id::DOUBLE, 0.5) AS p50, quantile_cont(fb_campaign_id::DOUBLE, 0.75) AS p75, max(fb_campaign_id::DOUBLE) AS max FROM r
UNION ALL SELECT 'interest' AS column_name, count(interest::DOUBLE) AS n, avg(interest::DOUBLE) AS mean, stddev_samp(interest::DOUBLE) AS stddev, min(interest::DOUBLE) AS min, quantile_cont(interest::DOUBLE, 0.25) AS p25, quantile_cont(interest::DOUBLE, 0.5) AS p50, quantile_cont(interest::DOUBLE, 0.75) AS p75, max(interest::DOUBLE) AS max FROM r
UNION ALL SELECT 'Impressions' AS column_name, count(Impressions::DOUBLE) AS n, avg(Impressions::DOUBLE) AS mean, stddev_samp(Impressions::DOUBLE) AS stddev, min(Impressions::DOUBLE) AS min, quantile_cont(Impressions::DOUBLE, 0.25) AS p25, quantile_cont(Impressions::DOUBLE, 0.5) AS p50, quantile_cont(Impressions::DOUBLE, 0.75) AS p75, max(Impressions::DOUBLE) AS max FROM r
UNION ALL SELECT 'Clicks' AS column_name, count(Clicks::DOUBLE) AS n, avg(Clicks::DOUBLE) AS mean, stddev_samp(Clicks::DOUBLE) AS stddev, min(Clicks::DOUBLE) AS min, quantile_cont(Clicks::DOUBLE, 0.25) AS p25, quantile_cont(Clicks::DOUBLE, 0.5) AS p50, quantile_cont(Clicks::DOUBLE, 0.75) AS p75, max(Clicks::DOUBLE) AS max FROM r
UNION ALL SELECT 'Spent' AS column_name, count(sp) AS n, avg(sp) AS mean, stddev_samp(sp) AS stddev, min(sp) AS min, quantile_cont(sp, 0.25) AS p25, quantile_cont(sp, 0.5) AS p50, quantile_cont(sp, 0.75) AS p75, max(sp) AS max FROM r
UNION ALL SELECT 'Total_Conversion' AS column_name, count(Total_Conversion::DOUBLE) AS n, avg(Total_Conversion::DOUBLE) AS mean, stddev_samp(Total_Conversion::DOUBLE) AS stddev, min(Total_Conversion::DOUBLE) AS min, quantile_cont(Total_Conversion::DOUBLE, 0.25) AS p25, quantile_cont(Total_Conversion::DOUBLE, 0.5) AS p50, quantile_cont(Total_Conversion::DOUBLE, 0.75) AS p75, max(Total_Conversion::DOUBLE) AS max FROM r
UNION ALL SELECT 'Approved_Conversion' AS column_name, count(Approved_Conversion::DOUBLE) AS n, avg(Approved_Conversion::DOUBLE) AS mean, stddev_samp(Approved_Conversion::DOUBLE) AS stddev, min(Approved_Conversion::DOUBLE) AS min, quantile_cont(Approved_Conversion::DOUBLE, 0.25) AS p25, quantile_cont(Approved_Conversion::DOUBLE, 0.5) AS p50, quantile_cont(Approved_Conversion::DOUBLE, 0.75) AS p75, max(Approved_Conversion::DOUBLE) AS max FROM r
