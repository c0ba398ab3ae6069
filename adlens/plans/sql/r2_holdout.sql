-- R² on held-out ads of a baseline prediction: the training mean of the label in the ad's
-- campaign, else the overall training mean.
WITH s AS (SELECT *, (('0x' || substr(md5(ad_id::VARCHAR || ':0'), 1, 8))::BIGINT % 100 < 80) AS train FROM ad_performance)
SELECT 'Impressions' AS label, count(*) AS rows,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM (SELECT t.Impressions::DOUBLE AS y, coalesce(cm.m, (SELECT avg(Impressions) FROM s WHERE train)) AS p
      FROM s AS t LEFT JOIN (SELECT xyz_campaign_id, avg(Impressions) AS m FROM s WHERE train AND Impressions IS NOT NULL GROUP BY 1) AS cm
        ON cm.xyz_campaign_id IS NOT DISTINCT FROM t.xyz_campaign_id
      WHERE NOT t.train) AS x
WHERE y IS NOT NULL AND p IS NOT NULL
UNION ALL
SELECT 'Clicks' AS label, count(*) AS rows,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM (SELECT t.Clicks::DOUBLE AS y, coalesce(cm.m, (SELECT avg(Clicks) FROM s WHERE train)) AS p
      FROM s AS t LEFT JOIN (SELECT xyz_campaign_id, avg(Clicks) AS m FROM s WHERE train AND Clicks IS NOT NULL GROUP BY 1) AS cm
        ON cm.xyz_campaign_id IS NOT DISTINCT FROM t.xyz_campaign_id
      WHERE NOT t.train) AS x
WHERE y IS NOT NULL AND p IS NOT NULL
UNION ALL
SELECT 'Total_Conversion' AS label, count(*) AS rows,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM (SELECT t.Total_Conversion::DOUBLE AS y, coalesce(cm.m, (SELECT avg(Total_Conversion) FROM s WHERE train)) AS p
      FROM s AS t LEFT JOIN (SELECT xyz_campaign_id, avg(Total_Conversion) AS m FROM s WHERE train AND Total_Conversion IS NOT NULL GROUP BY 1) AS cm
        ON cm.xyz_campaign_id IS NOT DISTINCT FROM t.xyz_campaign_id
      WHERE NOT t.train) AS x
WHERE y IS NOT NULL AND p IS NOT NULL
UNION ALL
SELECT 'Approved_Conversion' AS label, count(*) AS rows,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM (SELECT t.Approved_Conversion::DOUBLE AS y, coalesce(cm.m, (SELECT avg(Approved_Conversion) FROM s WHERE train)) AS p
      FROM s AS t LEFT JOIN (SELECT xyz_campaign_id, avg(Approved_Conversion) AS m FROM s WHERE train AND Approved_Conversion IS NOT NULL GROUP BY 1) AS cm
        ON cm.xyz_campaign_id IS NOT DISTINCT FROM t.xyz_campaign_id
      WHERE NOT t.train) AS x
WHERE y IS NOT NULL AND p IS NOT NULL
