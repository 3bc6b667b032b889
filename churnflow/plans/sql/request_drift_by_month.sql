-- Population stability index of every feature per month of requests.
WITH training AS (
  SELECT *, NULL::DATE AS month FROM subscriber_months WHERE churn IN ('Yes', 'No')
), arrived AS (
  SELECT *, CAST(DATE_TRUNC('month', sent_at) AS DATE) AS month FROM score_requests
  QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY received_at) = 1
), both_sides AS (
  SELECT * FROM training UNION ALL BY NAME SELECT * FROM arrived
), numbers AS (
  SELECT month, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (SELECT month, CAST(COLUMNS([
    'accountlength', 'numbervmailmessages', 'totaldayminutes', 'totaldaycalls', 'totaldaycharge',
    'totaleveminutes', 'totalevecalls', 'totalevecharge', 'totalnightminutes', 'totalnightcalls',
    'totalnightcharge', 'totalintlminutes', 'totalintlcalls', 'totalintlcharge',
    'numbercustomerservicecalls'
  ]) AS DOUBLE) FROM both_sides)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    accountlength, numbervmailmessages, totaldayminutes, totaldaycalls, totaldaycharge,
    totaleveminutes, totalevecalls, totalevecharge, totalnightminutes, totalnightcalls,
    totalnightcharge, totalintlminutes, totalintlcalls, totalintlcharge,
    numbercustomerservicecalls))
), ranked AS (
  SELECT column_name, v, CUME_DIST() OVER (PARTITION BY column_name ORDER BY v) AS share
  FROM numbers WHERE month IS NULL AND v IS NOT NULL
), edges AS (
  SELECT DISTINCT column_name, MIN(v) AS edge
  FROM ranked JOIN (SELECT UNNEST(RANGE(1, 10)) AS i) ON share >= i / 10.0 - 1e-12
  GROUP BY column_name, i
), binned AS (
  SELECT month, column_name, CASE WHEN v IS NULL THEN 'gap' ELSE COALESCE(CAST(
           (SELECT MIN(edge) FROM edges e WHERE e.column_name = n.column_name AND edge >= n.v)
           AS VARCHAR), 'above') END AS bin
  FROM numbers n
  UNION ALL
  SELECT month, 'internationalplan', COALESCE(internationalplan, '') FROM both_sides
  UNION ALL
  SELECT month, 'voicemailplan', COALESCE(voicemailplan, '') FROM both_sides
), counts AS (
  SELECT month, column_name, bin, COUNT(*) AS n FROM binned GROUP BY ALL
), months AS (
  SELECT month, column_name, SUM(n) AS requests FROM counts WHERE month IS NOT NULL GROUP BY ALL
), expected AS (
  SELECT column_name, bin, n / SUM(n) OVER (PARTITION BY column_name) AS e
  FROM counts WHERE month IS NULL
), shares AS (
  SELECT m.month, m.column_name, m.requests, GREATEST(COALESCE(c.n, 0) / m.requests, 0.0001) AS a,
         GREATEST(COALESCE(x.e, 0), 0.0001) AS e
  FROM months m
  JOIN (SELECT DISTINCT column_name, bin FROM counts) b USING (column_name)
  LEFT JOIN counts c ON c.month = m.month AND c.column_name = b.column_name AND c.bin = b.bin
  LEFT JOIN expected x ON x.column_name = b.column_name AND x.bin = b.bin
)
SELECT month, column_name, CAST(requests AS BIGINT) AS requests, SUM((a - e) * LN(a / e)) AS psi
FROM shares GROUP BY ALL
