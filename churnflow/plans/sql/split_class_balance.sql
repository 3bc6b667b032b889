-- Rows and within-part share per part and churn value.
WITH s AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5('split:24:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'holdout' END AS split FROM subscriber_months WHERE churn IN ('Yes', 'No')),
pairs AS (SELECT * FROM (VALUES ('train'), ('holdout')) AS a(split), (VALUES ('No'), ('Yes')) AS b(churn)),
c AS (SELECT pairs.split, pairs.churn, COUNT(s.row_id) AS rows
      FROM pairs LEFT JOIN s ON s.split = pairs.split AND s.churn = pairs.churn GROUP BY pairs.split, pairs.churn)
SELECT split, churn, rows, rows / NULLIF(SUM(rows) OVER (PARTITION BY split), 0) AS share FROM c
