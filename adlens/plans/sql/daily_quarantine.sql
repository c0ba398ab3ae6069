-- Daily rows failing validation with the first reason, repeats kept.
SELECT ad_id, stat_date, reported_at, source_file, reason
FROM (SELECT *, CASE WHEN xyz_campaign_id IS NULL OR fb_campaign_id IS NULL OR age IS NULL OR gender IS NULL OR interest IS NULL
              THEN 'missing_dimension'
            WHEN Impressions IS NULL OR Clicks IS NULL OR Spent IS NULL OR Total_Conversion IS NULL OR Approved_Conversion IS NULL
              THEN 'missing_metric'
            WHEN isnan(Spent) THEN 'nan_spent'
            WHEN replace(regexp_replace(age, '^\s+|\s+$', '', 'g'), '–', '-') NOT IN ('30-34', '35-39', '40-44', '45-49') THEN 'bad_age'
            WHEN (CASE WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('m', 'male') THEN 'M' WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('f', 'female') THEN 'F' ELSE regexp_replace(gender, '^\s+|\s+$', '', 'g') END) NOT IN ('M', 'F') THEN 'bad_gender' END AS reason FROM ad_daily) AS t
WHERE reason IS NOT NULL
