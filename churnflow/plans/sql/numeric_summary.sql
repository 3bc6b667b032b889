-- Count, mean, sample stddev, min and max over present values.
SELECT 'accountlength' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(CAST(accountlength AS DOUBLE)) THEN CAST(accountlength AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totaldaycharge' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(CAST(totaldaycharge AS DOUBLE)) THEN CAST(totaldaycharge AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totalnightcharge' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(CAST(totalnightcharge AS DOUBLE)) THEN CAST(totalnightcharge AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totalevecharge' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(CAST(totalevecharge AS DOUBLE)) THEN CAST(totalevecharge AS DOUBLE) END AS v FROM subscriber_months)
