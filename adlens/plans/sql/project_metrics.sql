-- Identifier and the five funnel metrics of every stored row.
SELECT ad_id, Impressions, Clicks, Spent, Total_Conversion, Approved_Conversion FROM ad_performance
