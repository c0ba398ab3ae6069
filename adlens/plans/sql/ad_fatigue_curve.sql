-- Rates per campaign and day since an ad's first day in the feed.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS place FROM ad_daily) AS d
           WHERE place = 1),
aged AS (SELECT *, (stat_date - min(stat_date) OVER (PARTITION BY ad_id))::INTEGER AS day FROM latest),
totals AS (SELECT xyz_campaign_id, day, count(DISTINCT ad_id) AS ads, coalesce(sum(Impressions), 0)::BIGINT AS Impressions,
                  coalesce(sum(Clicks), 0)::BIGINT AS Clicks, coalesce(sum(Total_Conversion), 0)::BIGINT AS Total_Conversion
           FROM aged WHERE coalesce(Clicks <= Impressions, true) GROUP BY ALL),
rates AS (SELECT *, Clicks * 100 / nullif(Impressions, 0) AS CTR, Total_Conversion * 100 / nullif(Impressions, 0) AS TCR FROM totals)
SELECT r.*, r.CTR / nullif(s.CTR, 0) AS ctr_vs_start
FROM rates AS r LEFT JOIN rates AS s ON s.day = 0 AND s.xyz_campaign_id IS NOT DISTINCT FROM r.xyz_campaign_id
