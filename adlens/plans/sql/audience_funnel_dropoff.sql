-- Step-to-step funnel rates per age band and gender over the distinct stored rows.
WITH t AS (SELECT DISTINCT * FROM ad_performance),
b AS (SELECT * REPLACE (replace(regexp_replace(age, '^\s+|\s+$', '', 'g'), '–', '-') AS age,
                        CASE WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('m', 'male') THEN 'M'
                             WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('f', 'female') THEN 'F'
                             ELSE regexp_replace(gender, '^\s+|\s+$', '', 'g') END AS gender) FROM t),
g AS (SELECT age, gender, count(*) AS rows,
                  coalesce(sum(Impressions), 0)::BIGINT AS Impressions, coalesce(sum(Clicks), 0)::BIGINT AS Clicks,
                  coalesce(sum(Total_Conversion), 0)::BIGINT AS Total_Conversion,
                  coalesce(sum(Approved_Conversion), 0)::BIGINT AS Approved_Conversion
           FROM b GROUP BY age, gender)
SELECT *, Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS click_through,
       Total_Conversion::DOUBLE / nullif(Clicks::DOUBLE, 0) AS enquiries_per_click,
       Approved_Conversion::DOUBLE / nullif(Total_Conversion::DOUBLE, 0) AS approval_rate
FROM g
