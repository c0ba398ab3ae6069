-- Lifetime rows against the daily rollup, ad by ad.
WITH d AS (SELECT DISTINCT * FROM ad_daily),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS rn,
                  count(*) OVER (PARTITION BY ad_id, stat_date) AS reports FROM d),
latest AS (SELECT * FROM ranked WHERE rn = 1),
dl AS (SELECT ad_id, sum(Impressions)::BIGINT AS Impressions, sum(Clicks)::BIGINT AS Clicks,
              sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent,
              sum(Total_Conversion)::BIGINT AS Total_Conversion, sum(Approved_Conversion)::BIGINT AS Approved_Conversion
       FROM latest GROUP BY ad_id),
lt AS (SELECT ad_id, count(*) AS lifetime_rows, max(Impressions) AS Impressions, max(Clicks) AS Clicks,
              max(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent,
              max(Total_Conversion) AS Total_Conversion, max(Approved_Conversion) AS Approved_Conversion
       FROM (SELECT DISTINCT * FROM ad_performance) AS x GROUP BY ad_id),
j AS (SELECT coalesce(lt.ad_id, dl.ad_id) AS ad_id,
        CASE WHEN lt.ad_id IS NULL THEN 'daily_only'
             WHEN dl.ad_id IS NULL THEN 'lifetime_only'
             WHEN lt.lifetime_rows >= 2 THEN 'conflict'
             WHEN lt.Impressions IS NOT DISTINCT FROM dl.Impressions AND lt.Clicks IS NOT DISTINCT FROM dl.Clicks
              AND ((lt.Spent IS NULL AND dl.Spent IS NULL) OR coalesce(abs(lt.Spent - dl.Spent) <= 0.01, false))
              AND lt.Total_Conversion IS NOT DISTINCT FROM dl.Total_Conversion
              AND lt.Approved_Conversion IS NOT DISTINCT FROM dl.Approved_Conversion THEN 'match'
             ELSE 'mismatch' END AS status,
        coalesce(lt.lifetime_rows, 0) AS lifetime_rows,
        lt.Impressions - dl.Impressions AS di, lt.Clicks - dl.Clicks AS dc, lt.Spent - dl.Spent AS ds,
        lt.Total_Conversion - dl.Total_Conversion AS dt, lt.Approved_Conversion - dl.Approved_Conversion AS da
      FROM lt FULL OUTER JOIN dl ON lt.ad_id = dl.ad_id)
SELECT ad_id, status, lifetime_rows,
       CASE WHEN status IN ('match', 'mismatch') THEN di END AS d_impressions,
       CASE WHEN status IN ('match', 'mismatch') THEN dc END AS d_clicks,
       CASE WHEN status IN ('match', 'mismatch') THEN ds END AS d_spent,
       CASE WHEN status IN ('match', 'mismatch') THEN dt END AS d_total,
       CASE WHEN status IN ('match', 'mismatch') THEN da END AS d_approved
FROM j
