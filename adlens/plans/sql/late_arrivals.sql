-- Rows per reporting delay (UTC report date minus stat date), first reports and restatements.
WITH d AS (SELECT DISTINCT ad_id, stat_date, reported_at FROM ad_daily),
m AS (SELECT *, min(reported_at) OVER (PARTITION BY ad_id, stat_date) AS first_at FROM d)
SELECT (CAST(timezone('UTC', reported_at) AS DATE) - stat_date)::INTEGER AS delay_days,
       count(*) FILTER (WHERE reported_at = first_at) AS first_reports,
       count(*) FILTER (WHERE reported_at <> first_at) AS restatements,
       count(*) AS rows
FROM m GROUP BY 1
