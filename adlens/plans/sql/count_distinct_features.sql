-- Distinct non-null values of each audience and campaign column.
SELECT 'xyz_campaign_id' AS feature, count(DISTINCT xyz_campaign_id) AS distinct_values FROM ad_performance
UNION ALL SELECT 'fb_campaign_id', count(DISTINCT fb_campaign_id) FROM ad_performance
UNION ALL SELECT 'age', count(DISTINCT age) FROM ad_performance
UNION ALL SELECT 'gender', count(DISTINCT gender) FROM ad_performance
UNION ALL SELECT 'interest', count(DISTINCT interest) FROM ad_performance
