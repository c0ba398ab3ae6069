-- Daily rates per audience group, age and gender over the latest reports.
WITH d AS (SELECT DISTINCT * FROM ad_daily),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS rn,
                  count(*) OVER (PARTITION BY ad_id, stat_date) AS reports FROM d),
latest AS (SELECT * FROM ranked WHERE rn = 1),
g AS (SELECT fb_campaign_id, age, gender, stat_date, count(*) AS ads,
             coalesce(sum(Impressions), 0)::BIGINT AS Impressions, coalesce(sum(Clicks), 0)::BIGINT AS Clicks,
             coalesce(sum(Total_Conversion), 0)::BIGINT AS Total_Conversion
      FROM latest GROUP BY fb_campaign_id, age, gender, stat_date)
SELECT *, Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
       Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR
FROM g
