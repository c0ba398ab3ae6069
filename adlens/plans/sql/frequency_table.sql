-- Rows per stored value of each factor (null is a value).
SELECT 'xyz_campaign_id' AS feature, xyz_campaign_id::VARCHAR AS value, count(*) AS rows FROM ad_performance GROUP BY 2
UNION ALL SELECT 'age', age, count(*) FROM ad_performance GROUP BY 2
UNION ALL SELECT 'gender', gender, count(*) FROM ad_performance GROUP BY 2
UNION ALL SELECT 'interest', interest::VARCHAR, count(*) FROM ad_performance GROUP BY 2
