-- Plan columns with null or empty values filled by the table's modes.
WITH modes AS (
  SELECT
    (SELECT value FROM (SELECT internationalplan AS value, COUNT(*) AS n FROM subscriber_months
       WHERE internationalplan IS NOT NULL AND internationalplan <> '' GROUP BY 1
       ORDER BY n DESC, value ASC LIMIT 1)) AS m_internationalplan,
    (SELECT value FROM (SELECT voicemailplan AS value, COUNT(*) AS n FROM subscriber_months
       WHERE voicemailplan IS NOT NULL AND voicemailplan <> '' GROUP BY 1
       ORDER BY n DESC, value ASC LIMIT 1)) AS m_voicemailplan
)
SELECT row_id, CASE WHEN internationalplan IS NULL OR internationalplan = '' THEN m_internationalplan ELSE internationalplan END AS internationalplan, CASE WHEN voicemailplan IS NULL OR voicemailplan = '' THEN m_voicemailplan ELSE voicemailplan END AS voicemailplan
FROM subscriber_months, modes
