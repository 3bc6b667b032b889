-- Per fold and numeric column, the mean over rows outside the fold.
WITH d AS (SELECT *, CAST(CAST(('0x' || substr(md5('fold:24:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold FROM subscriber_months WHERE churn IN ('Yes', 'No')), folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5))
SELECT f.fold, 'accountlength' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(accountlength AS DOUBLE)) THEN CAST(accountlength AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'numbervmailmessages' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(numbervmailmessages AS DOUBLE)) THEN CAST(numbervmailmessages AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totaldayminutes' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totaldayminutes AS DOUBLE)) THEN CAST(totaldayminutes AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totaldaycalls' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totaldaycalls AS DOUBLE)) THEN CAST(totaldaycalls AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totaldaycharge' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totaldaycharge AS DOUBLE)) THEN CAST(totaldaycharge AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totaleveminutes' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totaleveminutes AS DOUBLE)) THEN CAST(totaleveminutes AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totalevecalls' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totalevecalls AS DOUBLE)) THEN CAST(totalevecalls AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totalevecharge' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totalevecharge AS DOUBLE)) THEN CAST(totalevecharge AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totalnightminutes' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totalnightminutes AS DOUBLE)) THEN CAST(totalnightminutes AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totalnightcalls' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totalnightcalls AS DOUBLE)) THEN CAST(totalnightcalls AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totalnightcharge' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totalnightcharge AS DOUBLE)) THEN CAST(totalnightcharge AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totalintlminutes' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totalintlminutes AS DOUBLE)) THEN CAST(totalintlminutes AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totalintlcalls' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totalintlcalls AS DOUBLE)) THEN CAST(totalintlcalls AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'totalintlcharge' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(totalintlcharge AS DOUBLE)) THEN CAST(totalintlcharge AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
UNION ALL
SELECT f.fold, 'numbercustomerservicecalls' AS column_name, (SELECT AVG(CASE WHEN NOT isnan(CAST(numbercustomerservicecalls AS DOUBLE)) THEN CAST(numbercustomerservicecalls AS DOUBLE) END) FROM d WHERE d.fold <> f.fold) AS mean FROM folds f
