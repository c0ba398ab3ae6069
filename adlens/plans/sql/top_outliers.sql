-- Twenty largest values per funnel metric, ties by ad_id.
WITH long AS (
  SELECT 'Impressions' AS metric, ad_id, Impressions::DOUBLE AS value FROM ad_performance WHERE Impressions IS NOT NULL
  UNION ALL SELECT 'Clicks', ad_id, Clicks::DOUBLE FROM ad_performance WHERE Clicks IS NOT NULL
  UNION ALL SELECT 'Spent', ad_id, Spent FROM ad_performance WHERE Spent IS NOT NULL AND NOT isnan(Spent)
  UNION ALL SELECT 'Total_Conversion', ad_id, Total_Conversion::DOUBLE FROM ad_performance WHERE Total_Conversion IS NOT NULL
  UNION ALL SELECT 'Approved_Conversion', ad_id, Approved_Conversion::DOUBLE FROM ad_performance WHERE Approved_Conversion IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, ad_id ASC) AS rank FROM long)
SELECT metric, rank::INTEGER AS rank, ad_id, value FROM r WHERE rank <= 20
