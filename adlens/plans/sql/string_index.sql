-- Age and gender labels coded by descending frequency, ties by label.
WITH l AS (SELECT 'age' AS column_name, age AS label, count(*) AS frequency FROM ad_performance WHERE age IS NOT NULL GROUP BY 2
           UNION ALL SELECT 'gender', gender, count(*) FROM ad_performance WHERE gender IS NOT NULL GROUP BY 2)
SELECT column_name, label, frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, label ASC) - 1)::INTEGER AS index
FROM l
