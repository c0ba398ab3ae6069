-- Lifetime sums per ad over the latest daily reports.
WITH d AS (SELECT DISTINCT * FROM ad_daily),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS rn,
                  count(*) OVER (PARTITION BY ad_id, stat_date) AS reports FROM d),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT ad_id, count(*) AS days, min(stat_date) AS first_date, max(stat_date) AS last_date,
       sum(Impressions)::BIGINT AS Impressions, sum(Clicks)::BIGINT AS Clicks,
       sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent,
       sum(Total_Conversion)::BIGINT AS Total_Conversion, sum(Approved_Conversion)::BIGINT AS Approved_Conversion
FROM latest GROUP BY ad_id
