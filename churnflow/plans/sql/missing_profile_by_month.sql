-- Gap cells per bill month and schema column; empty text is a gap.
SELECT bill_month, 'churn' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE churn IS NULL OR churn = '') AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'accountlength' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE accountlength IS NULL) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'internationalplan' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE internationalplan IS NULL OR internationalplan = '') AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'voicemailplan' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE voicemailplan IS NULL OR voicemailplan = '') AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'numbervmailmessages' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE numbervmailmessages IS NULL) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totaldayminutes' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totaldayminutes IS NULL OR isnan(totaldayminutes)) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totaldaycalls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totaldaycalls IS NULL) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totaldaycharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totaldaycharge IS NULL OR isnan(totaldaycharge)) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totaleveminutes' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totaleveminutes IS NULL OR isnan(totaleveminutes)) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totalevecalls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalevecalls IS NULL) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totalevecharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalevecharge IS NULL OR isnan(totalevecharge)) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totalnightminutes' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalnightminutes IS NULL OR isnan(totalnightminutes)) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totalnightcalls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalnightcalls IS NULL) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totalnightcharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalnightcharge IS NULL OR isnan(totalnightcharge)) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totalintlminutes' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalintlminutes IS NULL OR isnan(totalintlminutes)) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totalintlcalls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalintlcalls IS NULL) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'totalintlcharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE totalintlcharge IS NULL OR isnan(totalintlcharge)) AS missing FROM subscriber_months GROUP BY bill_month
UNION ALL
SELECT bill_month, 'numbercustomerservicecalls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE numbercustomerservicecalls IS NULL) AS missing FROM subscriber_months GROUP BY bill_month
