-- The youngest band against each older band, TCR and ACR, with a verdict.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s),
long AS (SELECT age AS level, 'TCR' AS metric, TCR AS v FROM r WHERE age IS NOT NULL
         UNION ALL SELECT age, 'ACR', ACR FROM r WHERE age IS NOT NULL),
st AS (SELECT metric, level, count(v) AS n, avg(v) AS mean, var_samp(v) AS var FROM long GROUP BY metric, level),
p AS (SELECT a.metric, a.level AS level_a, b.level AS level_b, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
             CASE WHEN a.n >= 2 AND b.n >= 2 AND a.var / a.n + b.var / b.n > 0
                  THEN (a.mean - b.mean) / sqrt(a.var / a.n + b.var / b.n) END AS t,
             a.n + b.n - 2 AS dof
      FROM st AS a JOIN st AS b ON a.metric = b.metric AND a.level <> b.level),
q AS (SELECT *, sqrt(dof::DOUBLE) AS rt, least(pi() / 2 * sqrt(dof::DOUBLE), 15.0) AS umax FROM p),
q2 AS (SELECT *, least(atan(abs(t) / rt) * rt, umax) AS ulo FROM q),
q3 AS (SELECT *,
  list_sum(list_transform(range(0, 2001), lambda i:
      (CASE WHEN i = 0 OR i = 2000 THEN 1.0 WHEN i % 2 = 1 THEN 4.0 ELSE 2.0 END)
      * pow(greatest(cos((ulo + i * ((umax - ulo) / 2000.0)) / rt), 0.0), dof - 1.0))) * ((umax - ulo) / 2000.0) / 3.0 AS tail,
  list_sum(list_transform(range(0, 2001), lambda i:
      (CASE WHEN i = 0 OR i = 2000 THEN 1.0 WHEN i % 2 = 1 THEN 4.0 ELSE 2.0 END)
      * pow(greatest(cos((i * (umax / 2000.0)) / rt), 0.0), dof - 1.0))) * (umax / 2000.0) / 3.0 AS whole
  FROM q2),
res AS (SELECT metric, level_a, level_b, n_a, n_b, mean_a, mean_b, t, dof,
               CASE WHEN t IS NULL THEN NULL WHEN t >= 0 THEN tail / (2 * whole) ELSE 1 - tail / (2 * whole) END AS p
        FROM q3)
SELECT *, CASE WHEN p > 0.05 THEN 'not rejected' WHEN p IS NOT NULL THEN 'rejected' END AS verdict
FROM res WHERE level_a = '30-34' AND level_b IN ('35-39', '40-44', '45-49')
