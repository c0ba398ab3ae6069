-- Funnel totals and rates per interest category over distinct lifetime rows.
WITH b AS (SELECT DISTINCT * FROM ad_performance),
j AS (SELECT b.*, i.category FROM b LEFT JOIN interests AS i ON i.interest = b.interest),
g AS (SELECT category, count(DISTINCT ad_id) AS ads, count(DISTINCT interest) AS interests,
             sum(Impressions)::BIGINT AS Impressions, sum(Clicks)::BIGINT AS Clicks,
             sum(CASE WHEN isnan(Spent) THEN NULL ELSE Spent END) AS Spent,
             sum(Total_Conversion)::BIGINT AS Total_Conversion, sum(Approved_Conversion)::BIGINT AS Approved_Conversion
      FROM j GROUP BY category)
SELECT *, Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
       Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR
FROM g
