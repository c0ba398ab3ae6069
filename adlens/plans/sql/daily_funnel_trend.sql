-- Daily totals and rates per campaign over the latest reports.
WITH d AS (SELECT DISTINCT * FROM ad_daily),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS rn,
                  count(*) OVER (PARTITION BY ad_id, stat_date) AS reports FROM d),
latest AS (SELECT * FROM ranked WHERE rn = 1),
t AS (SELECT xyz_campaign_id, stat_date, count(*) AS ads,
        coalesce(sum(Impressions), 0)::BIGINT AS Impressions, coalesce(sum(Clicks), 0)::BIGINT AS Clicks,
        coalesce(sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END), 0.0) AS Spent,
        coalesce(sum(Total_Conversion), 0)::BIGINT AS Total_Conversion,
        coalesce(sum(Approved_Conversion), 0)::BIGINT AS Approved_Conversion
      FROM latest GROUP BY xyz_campaign_id, stat_date)
SELECT xyz_campaign_id, stat_date, ads, Impressions, Clicks, Spent, Total_Conversion, Approved_Conversion,
       Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR, Spent / nullif(Clicks::DOUBLE, 0) AS CPC,
       Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR
FROM t
