-- Stored rows against distinct rows (null equals null, NaN equals NaN).
WITH a AS (SELECT count(*) AS rows FROM ad_performance),
     d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ad_performance))
SELECT rows, distinct_rows, rows - distinct_rows AS excess_rows FROM a, d
