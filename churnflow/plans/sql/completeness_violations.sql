-- Columns breaking the loader's completeness rules.
SELECT * FROM (
SELECT 'churn' AS column_name, 'label' AS role, COUNT(*) FILTER (WHERE churn IS NULL OR churn = '') AS violations FROM subscriber_months
UNION ALL
SELECT 'accountlength' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE accountlength IS NULL) AS violations FROM subscriber_months
UNION ALL
SELECT 'internationalplan' AS column_name, 'categorical' AS role, COUNT(*) FILTER (WHERE internationalplan IS NULL OR internationalplan = '') AS violations FROM subscriber_months
UNION ALL
SELECT 'voicemailplan' AS column_name, 'categorical' AS role, COUNT(*) FILTER (WHERE voicemailplan IS NULL OR voicemailplan = '') AS violations FROM subscriber_months
UNION ALL
SELECT 'numbervmailmessages' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE numbervmailmessages IS NULL) AS violations FROM subscriber_months
UNION ALL
SELECT 'totaldayminutes' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totaldayminutes IS NULL OR isnan(totaldayminutes)) AS violations FROM subscriber_months
UNION ALL
SELECT 'totaldaycalls' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totaldaycalls IS NULL) AS violations FROM subscriber_months
UNION ALL
SELECT 'totaldaycharge' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totaldaycharge IS NULL OR isnan(totaldaycharge)) AS violations FROM subscriber_months
UNION ALL
SELECT 'totaleveminutes' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totaleveminutes IS NULL OR isnan(totaleveminutes)) AS violations FROM subscriber_months
UNION ALL
SELECT 'totalevecalls' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totalevecalls IS NULL) AS violations FROM subscriber_months
UNION ALL
SELECT 'totalevecharge' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totalevecharge IS NULL OR isnan(totalevecharge)) AS violations FROM subscriber_months
UNION ALL
SELECT 'totalnightminutes' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totalnightminutes IS NULL OR isnan(totalnightminutes)) AS violations FROM subscriber_months
UNION ALL
SELECT 'totalnightcalls' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totalnightcalls IS NULL) AS violations FROM subscriber_months
UNION ALL
SELECT 'totalnightcharge' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totalnightcharge IS NULL OR isnan(totalnightcharge)) AS violations FROM subscriber_months
UNION ALL
SELECT 'totalintlminutes' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totalintlminutes IS NULL OR isnan(totalintlminutes)) AS violations FROM subscriber_months
UNION ALL
SELECT 'totalintlcalls' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totalintlcalls IS NULL) AS violations FROM subscriber_months
UNION ALL
SELECT 'totalintlcharge' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE totalintlcharge IS NULL OR isnan(totalintlcharge)) AS violations FROM subscriber_months
UNION ALL
SELECT 'numbercustomerservicecalls' AS column_name, 'numeric' AS role, COUNT(*) FILTER (WHERE numbercustomerservicecalls IS NULL) AS violations FROM subscriber_months
) WHERE violations > 0
