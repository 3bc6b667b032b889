-- The three most frequent raw values per plan column, gaps included.
WITH v AS (
  SELECT 'internationalplan' AS column_name, internationalplan AS value FROM subscriber_months
  UNION ALL SELECT 'voicemailplan', voicemailplan FROM subscriber_months
), c AS (SELECT column_name, value, COUNT(*) AS rows FROM v GROUP BY column_name, value),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST) AS rank
  FROM c
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows FROM r WHERE rank <= 3
