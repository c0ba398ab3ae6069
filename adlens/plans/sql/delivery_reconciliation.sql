-- Every export file against the delivery log.
WITH rec AS (SELECT source_file, count(*) AS received_rows FROM ad_daily GROUP BY source_file),
lg AS (SELECT source_file, count(*) OVER (PARTITION BY source_file) AS attempts, status, rows_declared,
              row_number() OVER (PARTITION BY source_file ORDER BY delivered_at DESC, delivery_id DESC) AS rn
       FROM deliveries),
fin AS (SELECT * FROM lg WHERE rn = 1),
j AS (SELECT coalesce(fin.source_file, rec.source_file) AS source_file, coalesce(fin.attempts, 0) AS attempts,
             fin.status AS final_status, fin.rows_declared AS declared_rows, coalesce(rec.received_rows, 0) AS received_rows
      FROM fin FULL OUTER JOIN rec ON fin.source_file = rec.source_file)
SELECT *, CASE WHEN attempts = 0 THEN 'not_logged' WHEN final_status = 'failed' THEN 'failed'
               WHEN received_rows = 0 THEN 'no_rows' WHEN declared_rows IS NULL THEN 'unknown_count'
               WHEN declared_rows <> received_rows THEN 'count_mismatch' ELSE 'ok' END AS verdict
FROM j
