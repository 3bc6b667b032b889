-- Rows per exact churn value, null and empty included.
SELECT churn, COUNT(*) AS rows FROM subscriber_months GROUP BY churn
