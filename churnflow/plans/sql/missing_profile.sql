-- Null (and NaN for doubles) cells per column.
SELECT 'row_id' AS column_name, COUNT(*) FILTER (WHERE row_id IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'subscriber_id' AS column_name, COUNT(*) FILTER (WHERE subscriber_id IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'market' AS column_name, COUNT(*) FILTER (WHERE market IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'bill_month' AS column_name, COUNT(*) FILTER (WHERE bill_month IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'extracted_at' AS column_name, COUNT(*) FILTER (WHERE extracted_at IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'source_file' AS column_name, COUNT(*) FILTER (WHERE source_file IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'churn' AS column_name, COUNT(*) FILTER (WHERE churn IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'accountlength' AS column_name, COUNT(*) FILTER (WHERE accountlength IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'internationalplan' AS column_name, COUNT(*) FILTER (WHERE internationalplan IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'voicemailplan' AS column_name, COUNT(*) FILTER (WHERE voicemailplan IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'numbervmailmessages' AS column_name, COUNT(*) FILTER (WHERE numbervmailmessages IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'totaldayminutes' AS column_name, COUNT(*) FILTER (WHERE totaldayminutes IS NULL OR isnan(totaldayminutes)) AS missing FROM subscriber_months
UNION ALL
SELECT 'totaldaycalls' AS column_name, COUNT(*) FILTER (WHERE totaldaycalls IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'totaldaycharge' AS column_name, COUNT(*) FILTER (WHERE totaldaycharge IS NULL OR isnan(totaldaycharge)) AS missing FROM subscriber_months
UNION ALL
SELECT 'totaleveminutes' AS column_name, COUNT(*) FILTER (WHERE totaleveminutes IS NULL OR isnan(totaleveminutes)) AS missing FROM subscriber_months
UNION ALL
SELECT 'totalevecalls' AS column_name, COUNT(*) FILTER (WHERE totalevecalls IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'totalevecharge' AS column_name, COUNT(*) FILTER (WHERE totalevecharge IS NULL OR isnan(totalevecharge)) AS missing FROM subscriber_months
UNION ALL
SELECT 'totalnightminutes' AS column_name, COUNT(*) FILTER (WHERE totalnightminutes IS NULL OR isnan(totalnightminutes)) AS missing FROM subscriber_months
UNION ALL
SELECT 'totalnightcalls' AS column_name, COUNT(*) FILTER (WHERE totalnightcalls IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'totalnightcharge' AS column_name, COUNT(*) FILTER (WHERE totalnightcharge IS NULL OR isnan(totalnightcharge)) AS missing FROM subscriber_months
UNION ALL
SELECT 'totalintlminutes' AS column_name, COUNT(*) FILTER (WHERE totalintlminutes IS NULL OR isnan(totalintlminutes)) AS missing FROM subscriber_months
UNION ALL
SELECT 'totalintlcalls' AS column_name, COUNT(*) FILTER (WHERE totalintlcalls IS NULL) AS missing FROM subscriber_months
UNION ALL
SELECT 'totalintlcharge' AS column_name, COUNT(*) FILTER (WHERE totalintlcharge IS NULL OR isnan(totalintlcharge)) AS missing FROM subscriber_months
UNION ALL
SELECT 'numbercustomerservicecalls' AS column_name, COUNT(*) FILTER (WHERE numbercustomerservicecalls IS NULL) AS missing FROM subscriber_months
