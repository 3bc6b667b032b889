-- Each labelled row's part of the seeded 80/20 split.
SELECT row_id, CASE WHEN CAST(('0x' || substr(md5('split:24:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'holdout' END AS split
FROM subscriber_months WHERE churn IN ('Yes', 'No')
