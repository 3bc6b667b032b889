-- Per subscriber and bill month, the latest extract (larger row_id on a tie).
SELECT * EXCLUDE (rk) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY subscriber_id, bill_month
                               ORDER BY extracted_at DESC, row_id DESC) AS rk
  FROM subscriber_months
) WHERE rk = 1
