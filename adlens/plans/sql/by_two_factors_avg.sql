-- Mean of each funnel metric per pair of factor levels.
SELECT 'xyz_campaign_id' AS factor_1, xyz_campaign_id::VARCHAR AS level_1, 'age' AS factor_2, age AS level_2, avg(Impressions) AS Impressions, avg(Clicks) AS Clicks, avg(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, avg(Total_Conversion) AS Total_Conversion, avg(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2, 4
UNION ALL SELECT 'xyz_campaign_id' AS factor_1, xyz_campaign_id::VARCHAR AS level_1, 'gender' AS factor_2, gender AS level_2, avg(Impressions) AS Impressions, avg(Clicks) AS Clicks, avg(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, avg(Total_Conversion) AS Total_Conversion, avg(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2, 4
UNION ALL SELECT 'xyz_campaign_id' AS factor_1, xyz_campaign_id::VARCHAR AS level_1, 'interest' AS factor_2, interest::VARCHAR AS level_2, avg(Impressions) AS Impressions, avg(Clicks) AS Clicks, avg(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, avg(Total_Conversion) AS Total_Conversion, avg(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2, 4
UNION ALL SELECT 'age' AS factor_1, age AS level_1, 'gender' AS factor_2, gender AS level_2, avg(Impressions) AS Impressions, avg(Clicks) AS Clicks, avg(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, avg(Total_Conversion) AS Total_Conversion, avg(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2, 4
