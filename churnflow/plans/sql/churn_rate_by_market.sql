-- Rows, churners and churn rate per market over labelled rows.
SELECT market, COUNT(*) AS rows, COUNT(*) FILTER (WHERE churn = 'Yes') AS churners,
       COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*) AS churn_rate
FROM subscriber_months WHERE churn IN ('Yes', 'No') GROUP BY market
