-- Spend billed per campaign and month, restatements of closed months as corrections.
WITH reports AS (SELECT DISTINCT ad_id, stat_date, reported_at, xyz_campaign_id, CASE WHEN Spent IS NULL OR isnan(Spent) THEN 0 ELSE Spent END AS spent,
                        greatest(date_trunc('month', stat_date), date_trunc('month', reported_at - INTERVAL 5 DAY))::DATE AS month FROM ad_daily),
counted AS (SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY ad_id, stat_date, month ORDER BY reported_at DESC) = 1),
pairs AS (SELECT *, lag(spent) OVER ad_day AS old_spent, lag(xyz_campaign_id) OVER ad_day AS old_campaign
          FROM counted WINDOW ad_day AS (PARTITION BY ad_id, stat_date ORDER BY month)),
entries AS (SELECT xyz_campaign_id, month, CASE WHEN old_spent IS NULL THEN spent ELSE 0 END AS billed,
                   CASE WHEN old_spent IS NULL THEN 0 ELSE spent END AS corrections FROM pairs
            UNION ALL SELECT old_campaign, month, 0, -old_spent FROM pairs WHERE old_spent IS NOT NULL)
SELECT xyz_campaign_id, month, round(sum(billed), 2) AS billed, round(sum(corrections), 2) AS corrections, round(sum(billed + corrections), 2) AS amount
FROM entries GROUP BY ALL
