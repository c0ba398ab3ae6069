-- Campaign-day totals over the latest on-time report per ad-day (reported at most 7 UTC days
-- after the stat date), with the distinct late rows counted per campaign and day.
WITH d AS (SELECT DISTINCT * FROM ad_daily),
m AS (SELECT *, (CAST(timezone('UTC', reported_at) AS DATE) - stat_date) > 7 AS late FROM d),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS rn FROM m WHERE NOT late),
latest AS (SELECT * FROM ranked WHERE rn = 1),
t AS (SELECT xyz_campaign_id, stat_date, count(*) AS ads,
        coalesce(sum(Impressions), 0)::BIGINT AS Impressions, coalesce(sum(Clicks), 0)::BIGINT AS Clicks,
        coalesce(sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END), 0.0) AS Spent,
        coalesce(sum(Total_Conversion), 0)::BIGINT AS Total_Conversion,
        coalesce(sum(Approved_Conversion), 0)::BIGINT AS Approved_Conversion
      FROM latest GROUP BY xyz_campaign_id, stat_date),
l AS (SELECT xyz_campaign_id, stat_date, count(*) AS late_rows FROM m WHERE late GROUP BY xyz_campaign_id, stat_date)
SELECT coalesce(t.xyz_campaign_id, l.xyz_campaign_id) AS xyz_campaign_id, coalesce(t.stat_date, l.stat_date) AS stat_date,
       coalesce(t.ads, 0) AS ads, coalesce(t.Impressions, 0) AS Impressions, coalesce(t.Clicks, 0) AS Clicks,
       coalesce(t.Spent, 0.0) AS Spent, coalesce(t.Total_Conversion, 0) AS Total_Conversion,
       coalesce(t.Approved_Conversion, 0) AS Approved_Conversion,
       t.Clicks::DOUBLE * 100 / nullif(t.Impressions::DOUBLE, 0) AS CTR, t.Spent / nullif(t.Clicks::DOUBLE, 0) AS CPC,
       t.Total_Conversion::DOUBLE * 100 / nullif(t.Impressions::DOUBLE, 0) AS TCR,
       coalesce(l.late_rows, 0) AS late_rows
FROM t FULL OUTER JOIN l ON t.xyz_campaign_id IS NOT DISTINCT FROM l.xyz_campaign_id AND t.stat_date = l.stat_date
