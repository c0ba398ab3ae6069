-- Twenty largest-spend valid ad-days per campaign.
WITH d AS (SELECT DISTINCT * FROM ad_daily),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date ORDER BY reported_at DESC) AS rn,
                  count(*) OVER (PARTITION BY ad_id, stat_date) AS reports FROM d),
latest AS (SELECT * FROM ranked WHERE rn = 1),
v AS (SELECT *, row_number() OVER (PARTITION BY xyz_campaign_id ORDER BY Spent DESC, ad_id ASC, stat_date ASC) AS rank
      FROM latest WHERE Spent IS NOT NULL AND NOT isnan(Spent))
SELECT xyz_campaign_id, rank::INTEGER AS rank, ad_id, stat_date, Spent, Clicks FROM v WHERE rank <= 20
