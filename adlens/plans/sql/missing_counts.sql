-- Missing values per column: null, or NaN for the floating Spent column.
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE ad_id IS NULL) AS ad_id,
  count(*) FILTER (WHERE xyz_campaign_id IS NULL) AS xyz_campaign_id,
  count(*) FILTER (WHERE fb_campaign_id IS NULL) AS fb_campaign_id,
  count(*) FILTER (WHERE age IS NULL) AS age,
  count(*) FILTER (WHERE gender IS NULL) AS gender,
  count(*) FILTER (WHERE interest IS NULL) AS interest,
  count(*) FILTER (WHERE Impressions IS NULL) AS Impressions,
  count(*) FILTER (WHERE Clicks IS NULL) AS Clicks,
  count(*) FILTER (WHERE Spent IS NULL OR isnan(Spent)) AS Spent,
  count(*) FILTER (WHERE Total_Conversion IS NULL) AS Total_Conversion,
  count(*) FILTER (WHERE Approved_Conversion IS NULL) AS Approved_Conversion
  FROM ad_performance)
SELECT 'ad_id' AS column_name, ad_id AS missing, n AS rows FROM t
UNION ALL SELECT 'xyz_campaign_id', xyz_campaign_id, n FROM t
UNION ALL SELECT 'fb_campaign_id', fb_campaign_id, n FROM t
UNION ALL SELECT 'age', age, n FROM t
UNION ALL SELECT 'gender', gender, n FROM t
UNION ALL SELECT 'interest', interest, n FROM t
UNION ALL SELECT 'Impressions', Impressions, n FROM t
UNION ALL SELECT 'Clicks', Clicks, n FROM t
UNION ALL SELECT 'Spent', Spent, n FROM t
UNION ALL SELECT 'Total_Conversion', Total_Conversion, n FROM t
UNION ALL SELECT 'Approved_Conversion', Approved_Conversion, n FROM t
