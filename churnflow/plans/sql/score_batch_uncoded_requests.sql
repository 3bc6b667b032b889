-- Request rows whose plan value, gaps filled, no labelled row has.
WITH plans AS (
  SELECT request_id, subscriber_id, received_at, 'internationalplan' AS column_name,
         NULLIF(internationalplan, '') AS value FROM score_requests
  UNION ALL
  SELECT request_id, subscriber_id, received_at, 'voicemailplan', NULLIF(voicemailplan, '')
  FROM score_requests
), modes AS (
  SELECT column_name, value AS mode FROM plans WHERE value IS NOT NULL
  GROUP BY column_name, value
  QUALIFY ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY COUNT(*) DESC, value) = 1
), coded AS (
  SELECT 'internationalplan' AS column_name, internationalplan AS value
  FROM subscriber_months WHERE churn IN ('Yes', 'No')
  UNION
  SELECT 'voicemailplan', voicemailplan FROM subscriber_months WHERE churn IN ('Yes', 'No')
)
SELECT request_id, subscriber_id, received_at, column_name, COALESCE(value, mode) AS value
FROM plans JOIN modes USING (column_name)
WHERE NOT EXISTS (SELECT 1 FROM coded c
                  WHERE c.column_name = plans.column_name AND c.value = COALESCE(plans.value, mode))
