-- Rows, distinct rows, unlabelled rows and extract time range per landing file.
WITH d AS (SELECT source_file, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM subscriber_months) GROUP BY source_file)
SELECT s.source_file, COUNT(*) AS rows, d.distinct_rows,
       COUNT(*) FILTER (WHERE churn IS NULL OR churn = '') AS unlabelled,
       MIN(extracted_at) AS first_extracted, MAX(extracted_at) AS last_extracted
FROM subscriber_months s JOIN d ON d.source_file = s.source_file
GROUP BY s.source_file, d.distinct_rows
