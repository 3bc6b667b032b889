-- Exact PR area of the score, one curve point per distinct score.
WITH r AS (SELECT row_id, market, CASE WHEN churn = 'Yes' THEN 1.0 ELSE 0.0 END AS label,
       points / 100.0 AS score, CASE WHEN points > 50 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT *, LEAST(100, 10 * numbercustomerservicecalls
                      + CASE WHEN internationalplan = 'yes' THEN 25 ELSE 0 END
                      + CAST(FLOOR(totaldayminutes / 15) AS INTEGER)) AS points
      FROM subscriber_months
      WHERE churn IN ('Yes', 'No') AND numbercustomerservicecalls IS NOT NULL
        AND totaldayminutes IS NOT NULL AND NOT isnan(totaldayminutes))),
sc AS (SELECT score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg FROM r GROUP BY score),
cum AS (SELECT score, pos, neg, SUM(pos) OVER (ORDER BY score DESC) AS tp, SUM(neg) OVER (ORDER BY score DESC) AS fp FROM sc),
t AS (SELECT SUM(pos) AS p FROM sc),
pts AS (SELECT tp / p AS rr, tp / (tp + fp) AS q, (tp - pos) / p AS rr0,
               CASE WHEN tp - pos + fp - neg > 0 THEN (tp - pos) / (tp - pos + fp - neg) ELSE tp / (tp + fp) END AS q0
        FROM cum, t WHERE p > 0)
SELECT (SELECT SUM((rr - rr0) * (q + q0) / 2) FROM pts) AS pr_area
