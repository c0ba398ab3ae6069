-- Distinct stored values of each factor as text, null included.
SELECT DISTINCT 'xyz_campaign_id' AS feature, xyz_campaign_id::VARCHAR AS value FROM ad_performance
UNION ALL SELECT DISTINCT 'age', age FROM ad_performance
UNION ALL SELECT DISTINCT 'gender', gender FROM ad_performance
UNION ALL SELECT DISTINCT 'interest', interest::VARCHAR FROM ad_performance
