-- Most frequent non-empty value per plan column, ties to the smaller.
WITH v AS (
  SELECT 'internationalplan' AS column_name, internationalplan AS value FROM subscriber_months
  UNION ALL SELECT 'voicemailplan', voicemailplan FROM subscriber_months
), c AS (
  SELECT column_name, value, COUNT(*) AS n FROM v
  WHERE value IS NOT NULL AND value <> '' GROUP BY column_name, value
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rk FROM c
), cols AS (SELECT * FROM (VALUES ('internationalplan'), ('voicemailplan')) AS t(column_name))
SELECT cols.column_name, r.value AS mode, COALESCE(r.n, 0) AS rows
FROM cols LEFT JOIN r ON r.column_name = cols.column_name AND r.rk = 1
