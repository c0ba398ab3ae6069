-- Every quality check of the lifetime export with the rows it flags.
WITH n AS (SELECT count(*) AS checked_rows FROM ad_performance),
s AS (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance),
checks AS (
  SELECT 'missing:ad_id' AS "check", count(*) FILTER (WHERE ad_id IS NULL) AS violations FROM s
  UNION ALL SELECT 'missing:xyz_campaign_id', count(*) FILTER (WHERE xyz_campaign_id IS NULL) FROM s
  UNION ALL SELECT 'missing:fb_campaign_id', count(*) FILTER (WHERE fb_campaign_id IS NULL) FROM s
  UNION ALL SELECT 'missing:age', count(*) FILTER (WHERE age IS NULL) FROM s
  UNION ALL SELECT 'missing:gender', count(*) FILTER (WHERE gender IS NULL) FROM s
  UNION ALL SELECT 'missing:interest', count(*) FILTER (WHERE interest IS NULL) FROM s
  UNION ALL SELECT 'missing:Impressions', count(*) FILTER (WHERE Impressions IS NULL) FROM s
  UNION ALL SELECT 'missing:Clicks', count(*) FILTER (WHERE Clicks IS NULL) FROM s
  UNION ALL SELECT 'missing:Spent', count(*) FILTER (WHERE sp IS NULL) FROM s
  UNION ALL SELECT 'missing:Total_Conversion', count(*) FILTER (WHERE Total_Conversion IS NULL) FROM s
  UNION ALL SELECT 'missing:Approved_Conversion', count(*) FILTER (WHERE Approved_Conversion IS NULL) FROM s
  UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM ad_performance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_performance))
  UNION ALL SELECT 'repeated_audience_rows', coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM ad_performance
      WHERE fb_campaign_id IS NOT NULL GROUP BY fb_campaign_id HAVING count(*) > 1)), 0)
  UNION ALL SELECT 'zero_spend_any', count(*) FILTER (WHERE sp = 0 AND (coalesce(Impressions > 0, false)
      OR coalesce(Clicks > 0, false) OR coalesce(Total_Conversion > 0, false) OR coalesce(Approved_Conversion > 0, false))) FROM s
  UNION ALL SELECT 'zero_spend:Impressions', count(*) FILTER (WHERE sp = 0 AND Impressions > 0) FROM s
  UNION ALL SELECT 'zero_spend:Clicks', count(*) FILTER (WHERE sp = 0 AND Clicks > 0) FROM s
  UNION ALL SELECT 'zero_spend:Total_Conversion', count(*) FILTER (WHERE sp = 0 AND Total_Conversion > 0) FROM s
  UNION ALL SELECT 'zero_spend:Approved_Conversion', count(*) FILTER (WHERE sp = 0 AND Approved_Conversion > 0) FROM s
  UNION ALL SELECT 'order:Clicks>Impressions', count(*) FILTER (WHERE Clicks > Impressions) FROM s
  UNION ALL SELECT 'order:Total_Conversion>Clicks', count(*) FILTER (WHERE Total_Conversion > Clicks) FROM s
  UNION ALL SELECT 'order:Approved_Conversion>Clicks', count(*) FILTER (WHERE Approved_Conversion > Clicks) FROM s
  UNION ALL SELECT 'order:Total_Conversion>Impressions', count(*) FILTER (WHERE Total_Conversion > Impressions) FROM s
  UNION ALL SELECT 'order:Approved_Conversion>Impressions', count(*) FILTER (WHERE Approved_Conversion > Impressions) FROM s
  UNION ALL SELECT 'order:Approved_Conversion>Total_Conversion', count(*) FILTER (WHERE Approved_Conversion > Total_Conversion) FROM s)
SELECT "check", violations::BIGINT AS violations, checked_rows FROM checks, n
