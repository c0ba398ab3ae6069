-- First and latest report of every restated ad-day and the metric changes.
WITH d AS (SELECT DISTINCT * FROM ad_daily),
r AS (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at ASC) AS first_rn,
             row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS last_rn,
             count(*) OVER (PARTITION BY ad_id, stat_date) AS reports,
             CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM d),
f AS (SELECT * FROM r WHERE first_rn = 1 AND reports >= 2),
l AS (SELECT * FROM r WHERE last_rn = 1 AND reports >= 2)
SELECT f.ad_id, f.stat_date, f.reports, f.reported_at AS first_reported_at, l.reported_at AS latest_reported_at,
       l.Impressions - f.Impressions AS d_impressions, l.Clicks - f.Clicks AS d_clicks, l.sp - f.sp AS d_spent,
       l.Total_Conversion - f.Total_Conversion AS d_total, l.Approved_Conversion - f.Approved_Conversion AS d_approved
FROM f JOIN l ON f.ad_id = l.ad_id AND f.stat_date = l.stat_date
