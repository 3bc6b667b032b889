-- Plan values that differ from their trimmed lower-case form.
WITH v AS (
  SELECT 'internationalplan' AS column_name, internationalplan AS value FROM subscriber_months
  UNION ALL SELECT 'voicemailplan', voicemailplan FROM subscriber_months
)
SELECT column_name, value, lower(trim(value)) AS normalized, COUNT(*) AS rows
FROM v WHERE value IS NOT NULL AND value <> lower(trim(value))
GROUP BY column_name, value
