-- Breaches of the funnel and spend rules in the lifetime rows after corrections.
WITH base AS (SELECT DISTINCT * FROM ad_performance),
ch AS (SELECT DISTINCT * FROM ad_corrections),
v AS (SELECT *, lower(trim(op)) AS nop FROM ch WHERE lower(trim(op)) IN ('upsert', 'delete')),
fin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM v) AS x
        WHERE rn = 1),
kept AS (SELECT b.* FROM base AS b LEFT JOIN fin ON fin.ad_id = b.ad_id WHERE fin.ad_id IS NULL),
up_known AS (SELECT b.ad_id, b.xyz_campaign_id, b.fb_campaign_id, b.age, b.gender, b.interest,
                    f.Impressions, f.Clicks, f.Spent, f.Total_Conversion, f.Approved_Conversion
             FROM base AS b JOIN fin AS f ON f.ad_id = b.ad_id WHERE f.nop = 'upsert'),
up_new AS (SELECT f.ad_id, NULL::INTEGER AS xyz_campaign_id, NULL::BIGINT AS fb_campaign_id, NULL::VARCHAR AS age,
                  NULL::VARCHAR AS gender, NULL::INTEGER AS interest,
                  f.Impressions, f.Clicks, f.Spent, f.Total_Conversion, f.Approved_Conversion
           FROM fin AS f WHERE f.nop = 'upsert' AND f.ad_id NOT IN (SELECT ad_id FROM base)),
corrected AS (SELECT * FROM kept UNION ALL SELECT * FROM up_known UNION ALL SELECT * FROM up_new),
covered AS (SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(Spent) THEN Spent END AS Spent) FROM corrected),
counts AS (SELECT count(*) FILTER (Spent = 0 AND greatest(Impressions, Clicks, Total_Conversion, Approved_Conversion) > 0) AS "zero_spend_any",
                  count(*) FILTER (Spent = 0 AND Impressions > 0) AS "zero_spend:Impressions", count(*) FILTER (Spent = 0 AND Clicks > 0) AS "zero_spend:Clicks",
                  count(*) FILTER (Spent = 0 AND Total_Conversion > 0) AS "zero_spend:Total_Conversion",
                  count(*) FILTER (Spent = 0 AND Approved_Conversion > 0) AS "zero_spend:Approved_Conversion",
                  count(*) FILTER (Clicks > Impressions) AS "order:Clicks>Impressions", count(*) FILTER (Total_Conversion > Clicks) AS "order:Total_Conversion>Clicks",
                  count(*) FILTER (Approved_Conversion > Clicks) AS "order:Approved_Conversion>Clicks",
                  count(*) FILTER (Total_Conversion > Impressions) AS "order:Total_Conversion>Impressions",
                  count(*) FILTER (Approved_Conversion > Impressions) AS "order:Approved_Conversion>Impressions",
                  count(*) FILTER (Approved_Conversion > Total_Conversion) AS "order:Approved_Conversion>Total_Conversion" FROM covered)
SELECT "check", violations, (SELECT count(*) FROM covered) AS checked_rows FROM counts UNPIVOT (violations FOR "check" IN (COLUMNS(*)))
