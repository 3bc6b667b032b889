-- Exact quartile edges of filled account length.
WITH base AS (SELECT * FROM subscriber_months WHERE churn IN ('Yes', 'No')),
means AS (SELECT AVG(CASE WHEN NOT isnan(CAST(accountlength AS DOUBLE)) THEN CAST(accountlength AS DOUBLE) END) AS m_accountlength, AVG(CASE WHEN NOT isnan(CAST(numbervmailmessages AS DOUBLE)) THEN CAST(numbervmailmessages AS DOUBLE) END) AS m_numbervmailmessages, AVG(CASE WHEN NOT isnan(CAST(totaldayminutes AS DOUBLE)) THEN CAST(totaldayminutes AS DOUBLE) END) AS m_totaldayminutes, AVG(CASE WHEN NOT isnan(CAST(totaldaycalls AS DOUBLE)) THEN CAST(totaldaycalls AS DOUBLE) END) AS m_totaldaycalls, AVG(CASE WHEN NOT isnan(CAST(totaldaycharge AS DOUBLE)) THEN CAST(totaldaycharge AS DOUBLE) END) AS m_totaldaycharge, AVG(CASE WHEN NOT isnan(CAST(totaleveminutes AS DOUBLE)) THEN CAST(totaleveminutes AS DOUBLE) END) AS m_totaleveminutes, AVG(CASE WHEN NOT isnan(CAST(totalevecalls AS DOUBLE)) THEN CAST(totalevecalls AS DOUBLE) END) AS m_totalevecalls, AVG(CASE WHEN NOT isnan(CAST(totalevecharge AS DOUBLE)) THEN CAST(totalevecharge AS DOUBLE) END) AS m_totalevecharge, AVG(CASE WHEN NOT isnan(CAST(totalnightminutes AS DOUBLE)) THEN CAST(totalnightminutes AS DOUBLE) END) AS m_totalnightminutes, AVG(CASE WHEN NOT isnan(CAST(totalnightcalls AS DOUBLE)) THEN CAST(totalnightcalls AS DOUBLE) END) AS m_totalnightcalls, AVG(CASE WHEN NOT isnan(CAST(totalnightcharge AS DOUBLE)) THEN CAST(totalnightcharge AS DOUBLE) END) AS m_totalnightcharge, AVG(CASE WHEN NOT isnan(CAST(totalintlminutes AS DOUBLE)) THEN CAST(totalintlminutes AS DOUBLE) END) AS m_totalintlminutes, AVG(CASE WHEN NOT isnan(CAST(totalintlcalls AS DOUBLE)) THEN CAST(totalintlcalls AS DOUBLE) END) AS m_totalintlcalls, AVG(CASE WHEN NOT isnan(CAST(totalintlcharge AS DOUBLE)) THEN CAST(totalintlcharge AS DOUBLE) END) AS m_totalintlcharge, AVG(CASE WHEN NOT isnan(CAST(numbercustomerservicecalls AS DOUBLE)) THEN CAST(numbercustomerservicecalls AS DOUBLE) END) AS m_numbercustomerservicecalls FROM base),
modes AS (
  SELECT
    (SELECT value FROM (SELECT internationalplan AS value, COUNT(*) AS n FROM base
       WHERE internationalplan IS NOT NULL AND internationalplan <> '' GROUP BY 1
       ORDER BY n DESC, value ASC LIMIT 1)) AS m_internationalplan,
    (SELECT value FROM (SELECT voicemailplan AS value, COUNT(*) AS n FROM base
       WHERE voicemailplan IS NOT NULL AND voicemailplan <> '' GROUP BY 1
       ORDER BY n DESC, value ASC LIMIT 1)) AS m_voicemailplan
),
filled AS (SELECT base.* REPLACE (CASE WHEN accountlength IS NULL OR isnan(CAST(accountlength AS DOUBLE)) THEN m_accountlength ELSE CAST(accountlength AS DOUBLE) END AS accountlength, CASE WHEN numbervmailmessages IS NULL OR isnan(CAST(numbervmailmessages AS DOUBLE)) THEN m_numbervmailmessages ELSE CAST(numbervmailmessages AS DOUBLE) END AS numbervmailmessages, CASE WHEN totaldayminutes IS NULL OR isnan(CAST(totaldayminutes AS DOUBLE)) THEN m_totaldayminutes ELSE CAST(totaldayminutes AS DOUBLE) END AS totaldayminutes, CASE WHEN totaldaycalls IS NULL OR isnan(CAST(totaldaycalls AS DOUBLE)) THEN m_totaldaycalls ELSE CAST(totaldaycalls AS DOUBLE) END AS totaldaycalls, CASE WHEN totaldaycharge IS NULL OR isnan(CAST(totaldaycharge AS DOUBLE)) THEN m_totaldaycharge ELSE CAST(totaldaycharge AS DOUBLE) END AS totaldaycharge, CASE WHEN totaleveminutes IS NULL OR isnan(CAST(totaleveminutes AS DOUBLE)) THEN m_totaleveminutes ELSE CAST(totaleveminutes AS DOUBLE) END AS totaleveminutes, CASE WHEN totalevecalls IS NULL OR isnan(CAST(totalevecalls AS DOUBLE)) THEN m_totalevecalls ELSE CAST(totalevecalls AS DOUBLE) END AS totalevecalls, CASE WHEN totalevecharge IS NULL OR isnan(CAST(totalevecharge AS DOUBLE)) THEN m_totalevecharge ELSE CAST(totalevecharge AS DOUBLE) END AS totalevecharge, CASE WHEN totalnightminutes IS NULL OR isnan(CAST(totalnightminutes AS DOUBLE)) THEN m_totalnightminutes ELSE CAST(totalnightminutes AS DOUBLE) END AS totalnightminutes, CASE WHEN totalnightcalls IS NULL OR isnan(CAST(totalnightcalls AS DOUBLE)) THEN m_totalnightcalls ELSE CAST(totalnightcalls AS DOUBLE) END AS totalnightcalls, CASE WHEN totalnightcharge IS NULL OR isnan(CAST(totalnightcharge AS DOUBLE)) THEN m_totalnightcharge ELSE CAST(totalnightcharge AS DOUBLE) END AS totalnightcharge, CASE WHEN totalintlminutes IS NULL OR isnan(CAST(totalintlminutes AS DOUBLE)) THEN m_totalintlminutes ELSE CAST(totalintlminutes AS DOUBLE) END AS totalintlminutes, CASE WHEN totalintlcalls IS NULL OR isnan(CAST(totalintlcalls AS DOUBLE)) THEN m_totalintlcalls ELSE CAST(totalintlcalls AS DOUBLE) END AS totalintlcalls, CASE WHEN totalintlcharge IS NULL OR isnan(CAST(totalintlcharge AS DOUBLE)) THEN m_totalintlcharge ELSE CAST(totalintlcharge AS DOUBLE) END AS totalintlcharge, CASE WHEN numbercustomerservicecalls IS NULL OR isnan(CAST(numbercustomerservicecalls AS DOUBLE)) THEN m_numbercustomerservicecalls ELSE CAST(numbercustomerservicecalls AS DOUBLE) END AS numbercustomerservicecalls, CASE WHEN internationalplan IS NULL OR internationalplan = '' THEN m_internationalplan ELSE internationalplan END AS internationalplan, CASE WHEN voicemailplan IS NULL OR voicemailplan = '' THEN m_voicemailplan ELSE voicemailplan END AS voicemailplan) FROM base, means, modes),
fit_filled AS (SELECT * FROM filled),
codes AS (
  SELECT column_name, value, rows, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1 AS DOUBLE) AS code,
         COUNT(*) OVER (PARTITION BY column_name) AS k
  FROM (SELECT column_name, value, COUNT(*) AS rows FROM (
    SELECT 'internationalplan' AS column_name, internationalplan AS value FROM fit_filled
    UNION ALL SELECT 'voicemailplan', voicemailplan FROM fit_filled) GROUP BY column_name, value)
),
edges AS (
  SELECT MIN(v) FILTER (WHERE cn >= 0.25 * tot) AS e1, MIN(v) FILTER (WHERE cn >= 0.5 * tot) AS e2,
         MIN(v) FILTER (WHERE cn >= 0.75 * tot) AS e3
  FROM (SELECT v, SUM(n) OVER (ORDER BY v) AS cn, SUM(n) OVER () AS tot
        FROM (SELECT accountlength AS v, COUNT(*) AS n FROM fit_filled GROUP BY accountlength))
)
SELECT 1 AS edge_index, 0.25 AS q, e1 AS edge FROM edges UNION ALL SELECT 2, 0.5, e2 FROM edges UNION ALL SELECT 3, 0.75, e3 FROM edges
