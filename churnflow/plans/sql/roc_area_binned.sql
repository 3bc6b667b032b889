-- ROC area from at most 1000 score bins; the rule has fewer distinct scores, so it is exact.
WITH r AS (SELECT row_id, market, CASE WHEN churn = 'Yes' THEN 1.0 ELSE 0.0 END AS label,
       points / 100.0 AS score, CASE WHEN points > 50 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT *, LEAST(100, 10 * numbercustomerservicecalls
                      + CASE WHEN internationalplan = 'yes' THEN 25 ELSE 0 END
                      + CAST(FLOOR(totaldayminutes / 15) AS INTEGER)) AS points
      FROM subscriber_months
      WHERE churn IN ('Yes', 'No') AND numbercustomerservicecalls IS NOT NULL
        AND totaldayminutes IS NOT NULL AND NOT isnan(totaldayminutes))),
sc AS (SELECT score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg FROM r GROUP BY score),
cum AS (SELECT score, pos, neg, SUM(neg) OVER (ORDER BY score) - neg AS neg_below FROM sc),
t AS (SELECT SUM(pos) AS p, SUM(neg) AS n FROM sc)
SELECT CASE WHEN p > 0 AND n > 0 THEN SUM(pos * (neg_below + neg / 2.0)) / (p * n) END AS roc_area FROM cum, t GROUP BY p, n
