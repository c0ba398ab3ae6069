-- The band with the largest gain per campaign, ties to the lowest band.
WITH curve AS (SELECT xyz_campaign_id, (floor(Spent / 10) * 10)::BIGINT AS band, count(*) AS rows, round(avg(Clicks), 0) AS prediction
          FROM ad_performance
          WHERE xyz_campaign_id IS NOT NULL AND Clicks IS NOT NULL AND NOT isnan(Spent) AND Spent >= 0
          GROUP BY 1, 2),
gain AS (SELECT *, coalesce(prediction - lag(prediction) OVER (PARTITION BY xyz_campaign_id ORDER BY band), 0.0) AS gain FROM curve),
best AS (SELECT *, row_number() OVER (PARTITION BY xyz_campaign_id ORDER BY gain DESC, band ASC) AS rn FROM gain)
SELECT xyz_campaign_id, band, prediction, gain FROM best WHERE rn = 1
