-- One lifetime-shaped row per user and day from events, customers and nations.
WITH e AS (SELECT ev.*, c.c_nationkey, c.c_mktsegment, n.n_regionkey,
                  datediff('day', DATE '2024-01-01', CAST(ev.ts AS DATE)) AS d
           FROM events AS ev JOIN customer AS c ON c.c_custkey = ev.user_id JOIN nation AS n ON n.n_nationkey = c.c_nationkey)
SELECT (user_id * 1000 + d)::BIGINT AS ad_id, any_value(n_regionkey)::INTEGER AS xyz_campaign_id, user_id::BIGINT AS fb_campaign_id,
       any_value(c_mktsegment) AS age, CASE WHEN user_id % 2 = 0 THEN 'F' ELSE 'M' END AS gender,
       any_value(c_nationkey)::INTEGER AS interest,
       count(*) FILTER (WHERE event_type = 'view') AS Impressions,
       count(*) FILTER (WHERE event_type = 'click') AS Clicks,
       coalesce(sum(value) FILTER (WHERE event_type = 'click'), 0.0) AS Spent,
       count(*) FILTER (WHERE event_type = 'signup') AS Total_Conversion,
       count(*) FILTER (WHERE event_type = 'purchase') AS Approved_Conversion
FROM e GROUP BY user_id, d
