-- Zero spend with funnel activity: any count, then each count.
WITH z AS (SELECT * FROM ad_performance WHERE Spent = 0 AND NOT isnan(Spent))
SELECT 'any' AS rule, count(*) FILTER (WHERE coalesce(Impressions > 0, false) OR coalesce(Clicks > 0, false)
  OR coalesce(Total_Conversion > 0, false) OR coalesce(Approved_Conversion > 0, false)) AS violations FROM z
UNION ALL SELECT 'Impressions', count(*) FILTER (WHERE Impressions > 0) FROM z
UNION ALL SELECT 'Clicks', count(*) FILTER (WHERE Clicks > 0) FROM z
UNION ALL SELECT 'Total_Conversion', count(*) FILTER (WHERE Total_Conversion > 0) FROM z
UNION ALL SELECT 'Approved_Conversion', count(*) FILTER (WHERE Approved_Conversion > 0) FROM z
