-- Present count and mean of each numeric column.
SELECT 'accountlength' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(accountlength AS DOUBLE)) THEN CAST(accountlength AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'numbervmailmessages' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(numbervmailmessages AS DOUBLE)) THEN CAST(numbervmailmessages AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totaldayminutes' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totaldayminutes AS DOUBLE)) THEN CAST(totaldayminutes AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totaldaycalls' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totaldaycalls AS DOUBLE)) THEN CAST(totaldaycalls AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totaldaycharge' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totaldaycharge AS DOUBLE)) THEN CAST(totaldaycharge AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totaleveminutes' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totaleveminutes AS DOUBLE)) THEN CAST(totaleveminutes AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totalevecalls' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totalevecalls AS DOUBLE)) THEN CAST(totalevecalls AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totalevecharge' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totalevecharge AS DOUBLE)) THEN CAST(totalevecharge AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totalnightminutes' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totalnightminutes AS DOUBLE)) THEN CAST(totalnightminutes AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totalnightcalls' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totalnightcalls AS DOUBLE)) THEN CAST(totalnightcalls AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totalnightcharge' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totalnightcharge AS DOUBLE)) THEN CAST(totalnightcharge AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totalintlminutes' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totalintlminutes AS DOUBLE)) THEN CAST(totalintlminutes AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totalintlcalls' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totalintlcalls AS DOUBLE)) THEN CAST(totalintlcalls AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'totalintlcharge' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(totalintlcharge AS DOUBLE)) THEN CAST(totalintlcharge AS DOUBLE) END AS v FROM subscriber_months)
UNION ALL
SELECT 'numbercustomerservicecalls' AS column_name, COUNT(v) AS present, AVG(v) AS mean FROM (SELECT CASE WHEN NOT isnan(CAST(numbercustomerservicecalls AS DOUBLE)) THEN CAST(numbercustomerservicecalls AS DOUBLE) END AS v FROM subscriber_months)
