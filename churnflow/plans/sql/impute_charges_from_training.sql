-- Evening and night charges filled with their training-part means.
WITH s AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5('split:24:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'holdout' END AS split FROM subscriber_months WHERE churn IN ('Yes', 'No')),
m AS (SELECT AVG(CASE WHEN NOT isnan(CAST(totalevecharge AS DOUBLE)) THEN CAST(totalevecharge AS DOUBLE) END) AS me, AVG(CASE WHEN NOT isnan(CAST(totalnightcharge AS DOUBLE)) THEN CAST(totalnightcharge AS DOUBLE) END) AS mn FROM s WHERE split = 'train')
SELECT row_id, split,
       CASE WHEN totalevecharge IS NULL OR isnan(totalevecharge) THEN me ELSE totalevecharge END AS out_totalevecharge,
       CASE WHEN totalnightcharge IS NULL OR isnan(totalnightcharge) THEN mn ELSE totalnightcharge END AS out_totalnightcharge
FROM s, m
