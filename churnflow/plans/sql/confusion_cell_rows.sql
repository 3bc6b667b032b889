-- Every scored row with its confusion cell.
WITH r AS (SELECT row_id, market, CASE WHEN churn = 'Yes' THEN 1.0 ELSE 0.0 END AS label,
       points / 100.0 AS score, CASE WHEN points > 50 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT *, LEAST(100, 10 * numbercustomerservicecalls
                      + CASE WHEN internationalplan = 'yes' THEN 25 ELSE 0 END
                      + CAST(FLOOR(totaldayminutes / 15) AS INTEGER)) AS points
      FROM subscriber_months
      WHERE churn IN ('Yes', 'No') AND numbercustomerservicecalls IS NOT NULL
        AND totaldayminutes IS NOT NULL AND NOT isnan(totaldayminutes)))
SELECT row_id, CASE WHEN label = 1 AND prediction = 1 THEN 'TP' WHEN label = 0 AND prediction = 1 THEN 'FP'
                    WHEN label = 1 AND prediction = 0 THEN 'FN' ELSE 'TN' END AS cell,
       prediction = label AS agrees
FROM r
