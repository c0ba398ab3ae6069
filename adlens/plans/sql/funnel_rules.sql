-- Pairwise funnel-order breaches; a null side is no breach.
SELECT 'Clicks>Impressions' AS rule, count(*) FILTER (WHERE Clicks > Impressions) AS violations FROM ad_performance
UNION ALL SELECT 'Total_Conversion>Clicks', count(*) FILTER (WHERE Total_Conversion > Clicks) FROM ad_performance
UNION ALL SELECT 'Approved_Conversion>Clicks', count(*) FILTER (WHERE Approved_Conversion > Clicks) FROM ad_performance
UNION ALL SELECT 'Total_Conversion>Impressions', count(*) FILTER (WHERE Total_Conversion > Impressions) FROM ad_performance
UNION ALL SELECT 'Approved_Conversion>Impressions', count(*) FILTER (WHERE Approved_Conversion > Impressions) FROM ad_performance
UNION ALL SELECT 'Approved_Conversion>Total_Conversion', count(*) FILTER (WHERE Approved_Conversion > Total_Conversion) FROM ad_performance
