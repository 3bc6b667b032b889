-- Rows in each part of the split, 0 for an empty part.
WITH s AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5('split:24:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'holdout' END AS split FROM subscriber_months WHERE churn IN ('Yes', 'No')), parts AS (SELECT * FROM (VALUES ('train'), ('holdout')) AS t(split))
SELECT parts.split, COUNT(s.row_id) AS rows FROM parts LEFT JOIN s ON s.split = parts.split GROUP BY parts.split
