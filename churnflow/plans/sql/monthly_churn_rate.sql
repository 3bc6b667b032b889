-- Churn rate per bill month over the latest extract of each subscriber month.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY subscriber_id, bill_month
                                 ORDER BY extracted_at DESC, row_id DESC) AS rk
    FROM subscriber_months
  ) WHERE rk = 1
)
SELECT bill_month, COUNT(*) AS subscribers, COUNT(*) FILTER (WHERE churn = 'Yes') AS churners,
       COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*) AS churn_rate
FROM latest WHERE churn IN ('Yes', 'No')
GROUP BY bill_month
