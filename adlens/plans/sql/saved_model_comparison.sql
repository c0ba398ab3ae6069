-- Held-out score of every saved forest, each tree walked node by node.
WITH RECURSIVE ads AS (
  SELECT row_number() OVER () AS ad, xyz_campaign_id, replace(regexp_replace(age, '^\s+|\s+$', '', 'g'), '–', '-') AS age,
         CASE WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('m', 'male') THEN 'M'
              WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('f', 'female') THEN 'F' END AS gender,
         interest, Spent, Clicks
  FROM ad_performance
  WHERE ('0x' || substr(md5(ad_id::VARCHAR || ':0'), 1, 8))::BIGINT % 100 >= 80 AND Clicks <= Impressions AND Spent::VARCHAR <> 'nan'),
used AS (SELECT * FROM ads WHERE xyz_campaign_id IS NOT NULL AND interest IS NOT NULL AND gender IS NOT NULL
         AND age IN ('30-34', '35-39', '40-44', '45-49')),
walk AS (
  SELECT u.*, n.node_id FROM used AS u, forest_nodes AS n WHERE n.depth = 0
  UNION ALL
  SELECT w.ad, w.xyz_campaign_id, w.age, w.gender, w.interest, w.Spent, w.Clicks,
         CASE WHEN CASE n.feature WHEN 'xyz_campaign_id' THEN w.xyz_campaign_id <= n.threshold
                                  WHEN 'interest' THEN w.interest <= n.threshold
                                  WHEN 'Spent' THEN w.Spent <= n.threshold
                                  WHEN 'age' THEN list_contains(n.left_labels, w.age)
                                  ELSE list_contains(n.left_labels, w.gender) END
              THEN n.left_id ELSE n.right_id END
  FROM walk AS w JOIN forest_nodes AS n ON n.node_id = w.node_id WHERE n.feature <> 'leaf'),
scored AS (SELECT n.model_version, w.ad, w.Clicks, round(avg(n.prediction)) AS clicks_found
           FROM walk AS w JOIN forest_nodes AS n ON n.node_id = w.node_id AND n.feature = 'leaf' GROUP BY ALL),
totals AS (SELECT model_version, count(*) AS rows, sum((Clicks - clicks_found) ** 2) AS squares, var_pop(Clicks) * count(*) AS spread,
                  avg(abs(Clicks - clicks_found)) AS mean_abs_error FROM scored GROUP BY model_version)
SELECT v.model_version, v.trees, coalesce(t.rows, 0) AS rows, CASE WHEN t.spread > 0 THEN 1 - t.squares / t.spread END AS r2, t.mean_abs_error
FROM (SELECT model_version, count(DISTINCT tree_id) AS trees FROM forest_nodes GROUP BY model_version) AS v
LEFT JOIN totals AS t ON t.model_version = v.model_version
