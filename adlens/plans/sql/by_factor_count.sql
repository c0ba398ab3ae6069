-- Non-missing values of each funnel metric per factor level (NaN spend is missing).
SELECT 'xyz_campaign_id' AS factor, xyz_campaign_id::VARCHAR AS level, count(Impressions) AS Impressions, count(Clicks) AS Clicks, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, count(Total_Conversion) AS Total_Conversion, count(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2
UNION ALL SELECT 'age' AS factor, age AS level, count(Impressions) AS Impressions, count(Clicks) AS Clicks, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, count(Total_Conversion) AS Total_Conversion, count(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2
UNION ALL SELECT 'gender' AS factor, gender AS level, count(Impressions) AS Impressions, count(Clicks) AS Clicks, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, count(Total_Conversion) AS Total_Conversion, count(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2
UNION ALL SELECT 'interest' AS factor, interest::VARCHAR AS level, count(Impressions) AS Impressions, count(Clicks) AS Clicks, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, count(Total_Conversion) AS Total_Conversion, count(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2
