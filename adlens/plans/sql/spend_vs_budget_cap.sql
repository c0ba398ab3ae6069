-- Spend per campaign over the latest reports against the campaign's budget cap.
WITH d AS (SELECT DISTINCT * FROM ad_daily),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS rn,
                  count(*) OVER (PARTITION BY ad_id, stat_date) AS reports FROM d),
latest AS (SELECT * FROM ranked WHERE rn = 1),
s AS (SELECT xyz_campaign_id, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS spent,
             count(DISTINCT stat_date) AS active_days FROM latest GROUP BY xyz_campaign_id)
SELECT c.xyz_campaign_id, regexp_replace(c.advertiser, '^\s+|\s+$', '', 'g') AS advertiser, c.budget_cap,
       coalesce(s.spent, 0.0) AS spent,
       coalesce(s.spent, 0.0) / nullif(c.budget_cap, 0) AS share,
       CASE WHEN c.budget_cap IS NOT NULL THEN coalesce(s.spent, 0.0) > c.budget_cap END AS over_cap,
       coalesce(s.active_days, 0) AS active_days
FROM campaigns AS c LEFT JOIN s ON s.xyz_campaign_id = c.xyz_campaign_id
