-- Quartiles, whiskers and outlier count per funnel metric.
WITH r AS (
  SELECT *,
    coalesce(sp / nullif(Clicks::DOUBLE, 0), 10.0) AS CPC,
    Clicks::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS CTR,
    Total_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS TCR,
    Approved_Conversion::DOUBLE * 100 / nullif(Impressions::DOUBLE, 0) AS ACR,
    Approved_Conversion::DOUBLE * 100 / nullif(Total_Conversion::DOUBLE, 0) AS AR
  FROM (SELECT *, CASE WHEN isnan(Spent) THEN NULL ELSE Spent END AS sp FROM ad_performance) AS s),
long AS (
  SELECT 'Impressions' AS metric, ad_id, Impressions::DOUBLE AS value FROM r WHERE Impressions::DOUBLE IS NOT NULL
  UNION ALL SELECT 'Clicks' AS metric, ad_id, Clicks::DOUBLE AS value FROM r WHERE Clicks::DOUBLE IS NOT NULL
  UNION ALL SELECT 'Spent' AS metric, ad_id, sp AS value FROM r WHERE sp IS NOT NULL
  UNION ALL SELECT 'Total_Conversion' AS metric, ad_id, Total_Conversion::DOUBLE AS value FROM r WHERE Total_Conversion::DOUBLE IS NOT NULL
  UNION ALL SELECT 'Approved_Conversion' AS metric, ad_id, Approved_Conversion::DOUBLE AS value FROM r WHERE Approved_Conversion::DOUBLE IS NOT NULL),
q AS (SELECT metric, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY metric),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.metric, f.n, f.q1, f.median, f.q3, f.iqr,
       min(value) FILTER (WHERE value >= lf AND value <= uf) AS lower_whisker,
       max(value) FILTER (WHERE value >= lf AND value <= uf) AS upper_whisker,
       count(*) FILTER (WHERE value < lf OR value > uf) AS outliers
FROM f JOIN long USING (metric)
GROUP BY f.metric, f.n, f.q1, f.median, f.q3, f.iqr
