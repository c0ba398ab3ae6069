-- Ad-days whose valid report spent more than the daily budget in force.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS place FROM ad_daily) AS d
           WHERE place = 1),
days AS (SELECT d.*, s.setting_id, s.daily_budget FROM latest AS d JOIN ad_budgets AS s ON s.ad_id = d.ad_id AND s.valid_from <= d.stat_date
         QUALIFY row_number() OVER (PARTITION BY d.ad_id, d.stat_date ORDER BY s.valid_from DESC, s.setting_id DESC) = 1)
SELECT ad_id, stat_date, setting_id, daily_budget, Spent, Spent - daily_budget AS overspend, reported_at
FROM days WHERE Spent > daily_budget AND Spent::VARCHAR <> 'nan'
