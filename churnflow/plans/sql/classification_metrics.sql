-- Accuracy, precision and recall, null on a zero denominator.
WITH r AS (SELECT row_id, market, CASE WHEN churn = 'Yes' THEN 1.0 ELSE 0.0 END AS label,
       points / 100.0 AS score, CASE WHEN points > 50 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT *, LEAST(100, 10 * numbercustomerservicecalls
                      + CASE WHEN internationalplan = 'yes' THEN 25 ELSE 0 END
                      + CAST(FLOOR(totaldayminutes / 15) AS INTEGER)) AS points
      FROM subscriber_months
      WHERE churn IN ('Yes', 'No') AND numbercustomerservicecalls IS NOT NULL
        AND totaldayminutes IS NOT NULL AND NOT isnan(totaldayminutes))),
c AS (SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE prediction = label) AS correct,
      COUNT(*) FILTER (WHERE prediction <> label) AS wrong,
      COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
      COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
      FROM r)
SELECT (tp + tn) / NULLIF(total, 0) AS accuracy, tp / NULLIF(tp + fp, 0) AS precision, tp / NULLIF(tp + fn, 0) AS recall FROM c
