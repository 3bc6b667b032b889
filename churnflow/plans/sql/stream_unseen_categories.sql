-- Request plan values never seen in the labelled extract.
WITH vocab AS (
  SELECT DISTINCT 'internationalplan' AS column_name, internationalplan AS value FROM subscriber_months WHERE churn IN ('Yes', 'No')
  UNION SELECT DISTINCT 'voicemailplan', voicemailplan FROM subscriber_months WHERE churn IN ('Yes', 'No')
), req AS (
  SELECT 'internationalplan' AS column_name, internationalplan AS value, received_at FROM score_requests
  UNION ALL SELECT 'voicemailplan', voicemailplan, received_at FROM score_requests
)
SELECT column_name, value, COUNT(*) AS requests, MIN(received_at) AS first_received
FROM req WHERE value IS NOT NULL AND value <> '' AND (column_name, value) NOT IN (SELECT column_name, value FROM vocab WHERE value IS NOT NULL)
GROUP BY column_name, value
