-- Each labelled row's fold among five.
SELECT row_id, CAST(CAST(('0x' || substr(md5('fold:24:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
FROM subscriber_months WHERE churn IN ('Yes', 'No')
