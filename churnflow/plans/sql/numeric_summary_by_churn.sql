-- Count, mean and sample stddev per churn value and numeric column.
SELECT churn, 'accountlength' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(accountlength AS DOUBLE)) THEN CAST(accountlength AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'numbervmailmessages' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(numbervmailmessages AS DOUBLE)) THEN CAST(numbervmailmessages AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totaldayminutes' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totaldayminutes AS DOUBLE)) THEN CAST(totaldayminutes AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totaldaycalls' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totaldaycalls AS DOUBLE)) THEN CAST(totaldaycalls AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totaldaycharge' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totaldaycharge AS DOUBLE)) THEN CAST(totaldaycharge AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totaleveminutes' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totaleveminutes AS DOUBLE)) THEN CAST(totaleveminutes AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totalevecalls' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totalevecalls AS DOUBLE)) THEN CAST(totalevecalls AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totalevecharge' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totalevecharge AS DOUBLE)) THEN CAST(totalevecharge AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totalnightminutes' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totalnightminutes AS DOUBLE)) THEN CAST(totalnightminutes AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totalnightcalls' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totalnightcalls AS DOUBLE)) THEN CAST(totalnightcalls AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totalnightcharge' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totalnightcharge AS DOUBLE)) THEN CAST(totalnightcharge AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totalintlminutes' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totalintlminutes AS DOUBLE)) THEN CAST(totalintlminutes AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totalintlcalls' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totalintlcalls AS DOUBLE)) THEN CAST(totalintlcalls AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'totalintlcharge' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(totalintlcharge AS DOUBLE)) THEN CAST(totalintlcharge AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
UNION ALL
SELECT churn, 'numbercustomerservicecalls' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev
FROM (SELECT churn, CASE WHEN NOT isnan(CAST(numbercustomerservicecalls AS DOUBLE)) THEN CAST(numbercustomerservicecalls AS DOUBLE) END AS v FROM subscriber_months WHERE churn IN ('Yes', 'No'))
GROUP BY churn
