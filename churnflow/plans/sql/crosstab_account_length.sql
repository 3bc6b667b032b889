-- Contingency table of accountlength against the declared label values.
SELECT accountlength,
       COUNT(*) FILTER (WHERE churn = 'No') AS no_count,
       COUNT(*) FILTER (WHERE churn = 'Yes') AS yes_count,
       COUNT(*) FILTER (WHERE churn IS NULL OR churn NOT IN ('No', 'Yes')) AS other_count
FROM subscriber_months
GROUP BY accountlength
