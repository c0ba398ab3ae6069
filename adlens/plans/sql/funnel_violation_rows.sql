-- Rows breaking Clicks>Impressions or Approved_Conversion>Total_Conversion, once per broken rule.
SELECT 'Clicks>Impressions' AS rule, * FROM ad_performance WHERE Clicks > Impressions
UNION ALL
SELECT 'Approved_Conversion>Total_Conversion' AS rule, * FROM ad_performance WHERE Approved_Conversion > Total_Conversion
