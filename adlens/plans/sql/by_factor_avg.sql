-- Mean of each funnel metric per factor level (NaN spend as null).
SELECT 'xyz_campaign_id' AS factor, xyz_campaign_id::VARCHAR AS level, avg(Impressions) AS Impressions, avg(Clicks) AS Clicks, avg(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, avg(Total_Conversion) AS Total_Conversion, avg(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2
UNION ALL SELECT 'age' AS factor, age AS level, avg(Impressions) AS Impressions, avg(Clicks) AS Clicks, avg(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, avg(Total_Conversion) AS Total_Conversion, avg(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2
UNION ALL SELECT 'gender' AS factor, gender AS level, avg(Impressions) AS Impressions, avg(Clicks) AS Clicks, avg(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, avg(Total_Conversion) AS Total_Conversion, avg(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2
UNION ALL SELECT 'interest' AS factor, interest::VARCHAR AS level, avg(Impressions) AS Impressions, avg(Clicks) AS Clicks, avg(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent, avg(Total_Conversion) AS Total_Conversion, avg(Approved_Conversion) AS Approved_Conversion FROM ad_performance GROUP BY 2
