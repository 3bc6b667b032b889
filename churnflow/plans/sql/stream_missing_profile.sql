-- Gap cells per feature column over every request copy.
SELECT 'accountlength' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE accountlength IS NULL) AS missing FROM score_requests
UNION ALL
SELECT 'internationalplan' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE internationalplan IS NULL OR internationalplan = '') AS missing FROM score_requests
UNION ALL
SELECT 'voicemailplan' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE voicemailplan IS NULL OR voicemailplan = '') AS missing FROM score_requests
UNION ALL
SELECT 'numbervmailmessages' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE numbervmailmessages IS NULL) AS missing FROM score_requests
UNION ALL
SELECT 'totaldayminutes' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totaldayminutes IS NULL OR isnan(totaldayminutes)) AS missing FROM score_requests
UNION ALL
SELECT 'totaldaycalls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totaldaycalls IS NULL) AS missing FROM score_requests
UNION ALL
SELECT 'totaldaycharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totaldaycharge IS NULL OR isnan(totaldaycharge)) AS missing FROM score_requests
UNION ALL
SELECT 'totaleveminutes' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totaleveminutes IS NULL OR isnan(totaleveminutes)) AS missing FROM score_requests
UNION ALL
SELECT 'totalevecalls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalevecalls IS NULL) AS missing FROM score_requests
UNION ALL
SELECT 'totalevecharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalevecharge IS NULL OR isnan(totalevecharge)) AS missing FROM score_requests
UNION ALL
SELECT 'totalnightminutes' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalnightminutes IS NULL OR isnan(totalnightminutes)) AS missing FROM score_requests
UNION ALL
SELECT 'totalnightcalls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalnightcalls IS NULL) AS missing FROM score_requests
UNION ALL
SELECT 'totalnightcharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalnightcharge IS NULL OR isnan(totalnightcharge)) AS missing FROM score_requests
UNION ALL
SELECT 'totalintlminutes' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalintlminutes IS NULL OR isnan(totalintlminutes)) AS missing FROM score_requests
UNION ALL
SELECT 'totalintlcalls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalintlcalls IS NULL) AS missing FROM score_requests
UNION ALL
SELECT 'totalintlcharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalintlcharge IS NULL OR isnan(totalintlcharge)) AS missing FROM score_requests
UNION ALL
SELECT 'numbercustomerservicecalls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE numbercustomerservicecalls IS NULL) AS missing FROM score_requests
