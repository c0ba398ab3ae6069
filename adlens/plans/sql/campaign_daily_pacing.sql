-- Cumulative spend per campaign and day over the latest reports against an even share of the
-- budget cap for the days of its 365-day flight that the feed covers; 10 % band for on pace.
WITH d AS (SELECT DISTINCT * FROM ad_daily),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS rn FROM d),
latest AS (SELECT * FROM ranked WHERE rn = 1),
per_day AS (SELECT xyz_campaign_id, stat_date, coalesce(sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END), 0.0) AS spent
            FROM latest GROUP BY xyz_campaign_id, stat_date),
j AS (SELECT p.*, c.budget_cap, c.start_date, (SELECT min(stat_date) FROM ad_daily) AS feed_start,
             sum(p.spent) OVER (PARTITION BY p.xyz_campaign_id ORDER BY p.stat_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_spent
      FROM per_day AS p JOIN campaigns AS c ON c.xyz_campaign_id = p.xyz_campaign_id),
k AS (SELECT xyz_campaign_id, stat_date, spent, budget_cap, cumulative_spent,
             budget_cap * greatest(0, least(stat_date, start_date + 364) - greatest(start_date, feed_start) + 1) / 365 AS even_spend
      FROM j),
m AS (SELECT *, CASE WHEN budget_cap > 0 THEN cumulative_spent / nullif(even_spend, 0) END AS pace FROM k)
SELECT *, CASE WHEN pace IS NULL THEN NULL WHEN pace > 1.1 THEN 'over' WHEN pace < 0.9 THEN 'under' ELSE 'on_pace' END AS status
FROM m
