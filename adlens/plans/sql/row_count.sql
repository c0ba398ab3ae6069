-- Stored rows of the lifetime export.
SELECT count(*) AS rows FROM ad_performance
