-- Every stored spelling of age band and gender, its canonical value and validity.
WITH both_t AS (SELECT age, gender FROM ad_performance UNION ALL SELECT age, gender FROM ad_daily),
c AS (SELECT 'age' AS "column", age AS raw, count(*) AS rows FROM both_t WHERE age IS NOT NULL GROUP BY age
      UNION ALL SELECT 'gender', gender, count(*) FROM both_t WHERE gender IS NOT NULL GROUP BY gender)
SELECT "column", raw,
       CASE WHEN "column" = 'age' THEN replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '–', '-') ELSE CASE WHEN lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) IN ('m', 'male') THEN 'M' WHEN lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) IN ('f', 'female') THEN 'F' ELSE regexp_replace(raw, '^\s+|\s+$', '', 'g') END END AS canonical,
       CASE WHEN "column" = 'age' THEN replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '–', '-') IN ('30-34', '35-39', '40-44', '45-49')
            ELSE (CASE WHEN lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) IN ('m', 'male') THEN 'M' WHEN lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) IN ('f', 'female') THEN 'F' ELSE regexp_replace(raw, '^\s+|\s+$', '', 'g') END) IN ('M', 'F') END AS valid,
       rows
FROM c
