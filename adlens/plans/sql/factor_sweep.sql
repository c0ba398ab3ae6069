-- Rows, count, sum and mean of each funnel metric for every single factor and factor pair.
SELECT 'xyz_campaign_id' AS grouping, xyz_campaign_id::VARCHAR AS level_1, NULL::VARCHAR AS level_2, 'Impressions' AS metric, count(*) AS rows, count(Impressions) AS n, sum(Impressions)::DOUBLE AS total, sum(Impressions)::DOUBLE / nullif(count(Impressions), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'xyz_campaign_id' AS grouping, xyz_campaign_id::VARCHAR AS level_1, NULL::VARCHAR AS level_2, 'Clicks' AS metric, count(*) AS rows, count(Clicks) AS n, sum(Clicks)::DOUBLE AS total, sum(Clicks)::DOUBLE / nullif(count(Clicks), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'xyz_campaign_id' AS grouping, xyz_campaign_id::VARCHAR AS level_1, NULL::VARCHAR AS level_2, 'Spent' AS metric, count(*) AS rows, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS n, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE AS total, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE / nullif(count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'xyz_campaign_id' AS grouping, xyz_campaign_id::VARCHAR AS level_1, NULL::VARCHAR AS level_2, 'Total_Conversion' AS metric, count(*) AS rows, count(Total_Conversion) AS n, sum(Total_Conversion)::DOUBLE AS total, sum(Total_Conversion)::DOUBLE / nullif(count(Total_Conversion), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'xyz_campaign_id' AS grouping, xyz_campaign_id::VARCHAR AS level_1, NULL::VARCHAR AS level_2, 'Approved_Conversion' AS metric, count(*) AS rows, count(Approved_Conversion) AS n, sum(Approved_Conversion)::DOUBLE AS total, sum(Approved_Conversion)::DOUBLE / nullif(count(Approved_Conversion), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'age' AS grouping, age AS level_1, NULL::VARCHAR AS level_2, 'Impressions' AS metric, count(*) AS rows, count(Impressions) AS n, sum(Impressions)::DOUBLE AS total, sum(Impressions)::DOUBLE / nullif(count(Impressions), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'age' AS grouping, age AS level_1, NULL::VARCHAR AS level_2, 'Clicks' AS metric, count(*) AS rows, count(Clicks) AS n, sum(Clicks)::DOUBLE AS total, sum(Clicks)::DOUBLE / nullif(count(Clicks), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'age' AS grouping, age AS level_1, NULL::VARCHAR AS level_2, 'Spent' AS metric, count(*) AS rows, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS n, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE AS total, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE / nullif(count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'age' AS grouping, age AS level_1, NULL::VARCHAR AS level_2, 'Total_Conversion' AS metric, count(*) AS rows, count(Total_Conversion) AS n, sum(Total_Conversion)::DOUBLE AS total, sum(Total_Conversion)::DOUBLE / nullif(count(Total_Conversion), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'age' AS grouping, age AS level_1, NULL::VARCHAR AS level_2, 'Approved_Conversion' AS metric, count(*) AS rows, count(Approved_Conversion) AS n, sum(Approved_Conversion)::DOUBLE AS total, sum(Approved_Conversion)::DOUBLE / nullif(count(Approved_Conversion), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'gender' AS grouping, gender AS level_1, NULL::VARCHAR AS level_2, 'Impressions' AS metric, count(*) AS rows, count(Impressions) AS n, sum(Impressions)::DOUBLE AS total, sum(Impressions)::DOUBLE / nullif(count(Impressions), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'gender' AS grouping, gender AS level_1, NULL::VARCHAR AS level_2, 'Clicks' AS metric, count(*) AS rows, count(Clicks) AS n, sum(Clicks)::DOUBLE AS total, sum(Clicks)::DOUBLE / nullif(count(Clicks), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'gender' AS grouping, gender AS level_1, NULL::VARCHAR AS level_2, 'Spent' AS metric, count(*) AS rows, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS n, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE AS total, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE / nullif(count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'gender' AS grouping, gender AS level_1, NULL::VARCHAR AS level_2, 'Total_Conversion' AS metric, count(*) AS rows, count(Total_Conversion) AS n, sum(Total_Conversion)::DOUBLE AS total, sum(Total_Conversion)::DOUBLE / nullif(count(Total_Conversion), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'gender' AS grouping, gender AS level_1, NULL::VARCHAR AS level_2, 'Approved_Conversion' AS metric, count(*) AS rows, count(Approved_Conversion) AS n, sum(Approved_Conversion)::DOUBLE AS total, sum(Approved_Conversion)::DOUBLE / nullif(count(Approved_Conversion), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'interest' AS grouping, interest::VARCHAR AS level_1, NULL::VARCHAR AS level_2, 'Impressions' AS metric, count(*) AS rows, count(Impressions) AS n, sum(Impressions)::DOUBLE AS total, sum(Impressions)::DOUBLE / nullif(count(Impressions), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'interest' AS grouping, interest::VARCHAR AS level_1, NULL::VARCHAR AS level_2, 'Clicks' AS metric, count(*) AS rows, count(Clicks) AS n, sum(Clicks)::DOUBLE AS total, sum(Clicks)::DOUBLE / nullif(count(Clicks), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'interest' AS grouping, interest::VARCHAR AS level_1, NULL::VARCHAR AS level_2, 'Spent' AS metric, count(*) AS rows, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS n, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE AS total, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE / nullif(count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'interest' AS grouping, interest::VARCHAR AS level_1, NULL::VARCHAR AS level_2, 'Total_Conversion' AS metric, count(*) AS rows, count(Total_Conversion) AS n, sum(Total_Conversion)::DOUBLE AS total, sum(Total_Conversion)::DOUBLE / nullif(count(Total_Conversion), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'interest' AS grouping, interest::VARCHAR AS level_1, NULL::VARCHAR AS level_2, 'Approved_Conversion' AS metric, count(*) AS rows, count(Approved_Conversion) AS n, sum(Approved_Conversion)::DOUBLE AS total, sum(Approved_Conversion)::DOUBLE / nullif(count(Approved_Conversion), 0) AS mean FROM ad_performance GROUP BY 2
UNION ALL SELECT 'xyz_campaign_id+age' AS grouping, xyz_campaign_id::VARCHAR AS level_1, age AS level_2, 'Impressions' AS metric, count(*) AS rows, count(Impressions) AS n, sum(Impressions)::DOUBLE AS total, sum(Impressions)::DOUBLE / nullif(count(Impressions), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+age' AS grouping, xyz_campaign_id::VARCHAR AS level_1, age AS level_2, 'Clicks' AS metric, count(*) AS rows, count(Clicks) AS n, sum(Clicks)::DOUBLE AS total, sum(Clicks)::DOUBLE / nullif(count(Clicks), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+age' AS grouping, xyz_campaign_id::VARCHAR AS level_1, age AS level_2, 'Spent' AS metric, count(*) AS rows, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS n, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE AS total, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE / nullif(count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+age' AS grouping, xyz_campaign_id::VARCHAR AS level_1, age AS level_2, 'Total_Conversion' AS metric, count(*) AS rows, count(Total_Conversion) AS n, sum(Total_Conversion)::DOUBLE AS total, sum(Total_Conversion)::DOUBLE / nullif(count(Total_Conversion), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+age' AS grouping, xyz_campaign_id::VARCHAR AS level_1, age AS level_2, 'Approved_Conversion' AS metric, count(*) AS rows, count(Approved_Conversion) AS n, sum(Approved_Conversion)::DOUBLE AS total, sum(Approved_Conversion)::DOUBLE / nullif(count(Approved_Conversion), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+gender' AS grouping, xyz_campaign_id::VARCHAR AS level_1, gender AS level_2, 'Impressions' AS metric, count(*) AS rows, count(Impressions) AS n, sum(Impressions)::DOUBLE AS total, sum(Impressions)::DOUBLE / nullif(count(Impressions), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+gender' AS grouping, xyz_campaign_id::VARCHAR AS level_1, gender AS level_2, 'Clicks' AS metric, count(*) AS rows, count(Clicks) AS n, sum(Clicks)::DOUBLE AS total, sum(Clicks)::DOUBLE / nullif(count(Clicks), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+gender' AS grouping, xyz_campaign_id::VARCHAR AS level_1, gender AS level_2, 'Spent' AS metric, count(*) AS rows, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS n, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE AS total, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE / nullif(count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+gender' AS grouping, xyz_campaign_id::VARCHAR AS level_1, gender AS level_2, 'Total_Conversion' AS metric, count(*) AS rows, count(Total_Conversion) AS n, sum(Total_Conversion)::DOUBLE AS total, sum(Total_Conversion)::DOUBLE / nullif(count(Total_Conversion), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+gender' AS grouping, xyz_campaign_id::VARCHAR AS level_1, gender AS level_2, 'Approved_Conversion' AS metric, count(*) AS rows, count(Approved_Conversion) AS n, sum(Approved_Conversion)::DOUBLE AS total, sum(Approved_Conversion)::DOUBLE / nullif(count(Approved_Conversion), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+interest' AS grouping, xyz_campaign_id::VARCHAR AS level_1, interest::VARCHAR AS level_2, 'Impressions' AS metric, count(*) AS rows, count(Impressions) AS n, sum(Impressions)::DOUBLE AS total, sum(Impressions)::DOUBLE / nullif(count(Impressions), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+interest' AS grouping, xyz_campaign_id::VARCHAR AS level_1, interest::VARCHAR AS level_2, 'Clicks' AS metric, count(*) AS rows, count(Clicks) AS n, sum(Clicks)::DOUBLE AS total, sum(Clicks)::DOUBLE / nullif(count(Clicks), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+interest' AS grouping, xyz_campaign_id::VARCHAR AS level_1, interest::VARCHAR AS level_2, 'Spent' AS metric, count(*) AS rows, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS n, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE AS total, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE / nullif(count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+interest' AS grouping, xyz_campaign_id::VARCHAR AS level_1, interest::VARCHAR AS level_2, 'Total_Conversion' AS metric, count(*) AS rows, count(Total_Conversion) AS n, sum(Total_Conversion)::DOUBLE AS total, sum(Total_Conversion)::DOUBLE / nullif(count(Total_Conversion), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'xyz_campaign_id+interest' AS grouping, xyz_campaign_id::VARCHAR AS level_1, interest::VARCHAR AS level_2, 'Approved_Conversion' AS metric, count(*) AS rows, count(Approved_Conversion) AS n, sum(Approved_Conversion)::DOUBLE AS total, sum(Approved_Conversion)::DOUBLE / nullif(count(Approved_Conversion), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'age+gender' AS grouping, age AS level_1, gender AS level_2, 'Impressions' AS metric, count(*) AS rows, count(Impressions) AS n, sum(Impressions)::DOUBLE AS total, sum(Impressions)::DOUBLE / nullif(count(Impressions), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'age+gender' AS grouping, age AS level_1, gender AS level_2, 'Clicks' AS metric, count(*) AS rows, count(Clicks) AS n, sum(Clicks)::DOUBLE AS total, sum(Clicks)::DOUBLE / nullif(count(Clicks), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'age+gender' AS grouping, age AS level_1, gender AS level_2, 'Spent' AS metric, count(*) AS rows, count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS n, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE AS total, sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END)::DOUBLE / nullif(count(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'age+gender' AS grouping, age AS level_1, gender AS level_2, 'Total_Conversion' AS metric, count(*) AS rows, count(Total_Conversion) AS n, sum(Total_Conversion)::DOUBLE AS total, sum(Total_Conversion)::DOUBLE / nullif(count(Total_Conversion), 0) AS mean FROM ad_performance GROUP BY 2, 3
UNION ALL SELECT 'age+gender' AS grouping, age AS level_1, gender AS level_2, 'Approved_Conversion' AS metric, count(*) AS rows, count(Approved_Conversion) AS n, sum(Approved_Conversion)::DOUBLE AS total, sum(Approved_Conversion)::DOUBLE / nullif(count(Approved_Conversion), 0) AS mean FROM ad_performance GROUP BY 2, 3
