-- Mean clicks and spend of ad-days per campaign and daily budget in force.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS place FROM ad_daily) AS d
           WHERE place = 1),
days AS (SELECT d.*, s.setting_id, s.daily_budget FROM latest AS d JOIN ad_budgets AS s ON s.ad_id = d.ad_id AND s.valid_from <= d.stat_date
         QUALIFY row_number() OVER (PARTITION BY d.ad_id, d.stat_date ORDER BY s.valid_from DESC, s.setting_id DESC) = 1),
curve AS (SELECT xyz_campaign_id, daily_budget, count(*) AS ad_days, count(*) FILTER (Spent >= daily_budget AND NOT isnan(Spent)) AS full_days,
                 avg(Spent) FILTER (NOT isnan(Spent)) AS mean_spent, avg(Clicks) AS mean_clicks
          FROM days WHERE daily_budget IS NOT NULL AND coalesce(Clicks <= Impressions, true) GROUP BY ALL)
SELECT *, coalesce(mean_clicks - lag(mean_clicks) OVER (PARTITION BY xyz_campaign_id ORDER BY daily_budget), 0) AS gain FROM curve
