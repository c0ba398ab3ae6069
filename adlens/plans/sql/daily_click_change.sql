-- Clicks minus the previous present day's clicks per ad; 0 when undefined.
WITH d AS (SELECT DISTINCT * FROM ad_daily),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS rn,
                  count(*) OVER (PARTITION BY ad_id, stat_date) AS reports FROM d),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT ad_id, stat_date, Clicks,
       coalesce(Clicks - lag(Clicks) OVER (PARTITION BY ad_id ORDER BY stat_date), 0) AS diff
FROM latest
