-- A fixed logistic model applied to requests with the inputs present.
WITH z AS (
  SELECT request_id, -4.0 + 0.55 * numbercustomerservicecalls + 0.012 * totaldayminutes + 0.004 * totaleveminutes
         + CASE WHEN internationalplan = 'yes' THEN 2.0 ELSE 0.0 END - CASE WHEN voicemailplan = 'yes' THEN 0.8 ELSE 0.0 END AS z
  FROM score_requests
  WHERE numbercustomerservicecalls IS NOT NULL AND totaldayminutes IS NOT NULL AND NOT isnan(totaldayminutes)
    AND totaleveminutes IS NOT NULL AND NOT isnan(totaleveminutes)
)
SELECT request_id, [-z, z]::DOUBLE[] AS raw_prediction, [1 - 1 / (1 + exp(-z)), 1 / (1 + exp(-z))]::DOUBLE[] AS probability,
       CASE WHEN z > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM z
