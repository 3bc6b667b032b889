-- Rows without a usable label, per reason.
SELECT CASE WHEN churn IS NULL THEN 'label_null' WHEN churn = '' THEN 'label_empty'
            ELSE 'label_other' END AS reason, COUNT(*) AS rows
FROM subscriber_months
WHERE churn IS NULL OR churn NOT IN ('Yes', 'No')
GROUP BY 1
