-- Kaplan-Meier retention per month in which subscribers first appear.
WITH latest AS (
  SELECT subscriber_id, bill_month, churn FROM subscriber_months
  QUALIFY ROW_NUMBER() OVER (PARTITION BY subscriber_id, bill_month
                             ORDER BY extracted_at DESC, row_id DESC) = 1
), stays AS (
  SELECT MIN(bill_month) AS start,
         MIN(bill_month) FILTER (churn = 'Yes') AS gone,
         MAX(bill_month) AS last
  FROM latest WHERE churn IN ('Yes', 'No') GROUP BY subscriber_id
), lengths AS (
  SELECT CAST(date_trunc('month', start) AS DATE) AS cohort, gone IS NOT NULL AS leaves,
         date_diff('month', start, COALESCE(gone, last)) AS months
  FROM stays
), steps AS (
  SELECT cohort, UNNEST(range(0, MAX(months) + 1)) AS month_no FROM lengths GROUP BY cohort
), counts AS (
  SELECT s.cohort, s.month_no,
         COUNT(*) AS at_risk,
         COUNT(*) FILTER (l.leaves AND l.months = s.month_no) AS departed
  FROM steps s JOIN lengths l ON l.cohort = s.cohort AND l.months >= s.month_no
  GROUP BY ALL
)
SELECT cohort, month_no, at_risk, departed,
       PRODUCT(1 - departed / at_risk) OVER (PARTITION BY cohort ORDER BY month_no) AS retained
FROM counts
