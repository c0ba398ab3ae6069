-- Distinct campaign, age, gender and interest per audience id.
SELECT fb_campaign_id, count(*) AS rows,
       count(DISTINCT xyz_campaign_id) AS campaigns, count(DISTINCT age) AS ages,
       count(DISTINCT gender) AS genders, count(DISTINCT interest) AS interests,
       count(DISTINCT xyz_campaign_id) <= 1 AND count(DISTINCT age) <= 1
         AND count(DISTINCT gender) <= 1 AND count(DISTINCT interest) <= 1 AS consistent
FROM ad_performance
WHERE fb_campaign_id IS NOT NULL
GROUP BY fb_campaign_id
