-- Rows whose label is null or empty, with the reason.
SELECT row_id, subscriber_id, bill_month, source_file,
       CASE WHEN churn IS NULL THEN 'label_null' ELSE 'label_empty' END AS reason
FROM subscriber_months WHERE churn IS NULL OR churn = ''
