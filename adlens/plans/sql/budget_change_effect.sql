-- Clicks and spend per report in the seven days before and after a changed daily budget.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS place FROM ad_daily) AS d
           WHERE place = 1),
held AS (SELECT * FROM ad_budgets QUALIFY row_number() OVER (PARTITION BY ad_id, valid_from ORDER BY setting_id DESC) = 1),
steps AS (SELECT ad_id, valid_from, daily_budget AS new_budget, lag(daily_budget) OVER ad AS old_budget, lag(valid_from) OVER ad AS since,
                 coalesce(lead(valid_from) OVER ad, DATE '9999-01-01') AS until
          FROM held WINDOW ad AS (PARTITION BY ad_id ORDER BY valid_from)),
sides AS (SELECT s.*, d.stat_date < s.valid_from AS early, d.Clicks, d.Spent
          FROM steps AS s JOIN latest AS d ON d.ad_id = s.ad_id AND d.stat_date >= greatest(s.since, s.valid_from - 7)
               AND d.stat_date < least(s.until, s.valid_from + 7)
          WHERE old_budget <> new_budget AND d.Clicks IS NOT NULL AND d.Spent IS NOT NULL AND NOT isnan(d.Spent)),
changes AS (SELECT ad_id, valid_from, old_budget, new_budget, avg(Clicks) FILTER (early) AS cb, avg(Clicks) FILTER (NOT early) AS ca,
                   avg(Spent) FILTER (early) AS sb, avg(Spent) FILTER (NOT early) AS sa FROM sides GROUP BY ALL)
SELECT old_budget, new_budget, count(*) AS changes, avg(cb) AS clicks_before, avg(ca) AS clicks_after, avg(sb) AS spent_before,
       avg(sa) AS spent_after, count(*) FILTER (ca > cb) AS more_clicks
FROM changes WHERE cb IS NOT NULL AND ca IS NOT NULL GROUP BY ALL
