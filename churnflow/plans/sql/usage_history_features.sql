-- Each subscriber month with what the same subscriber's earlier months say.
WITH latest AS (
  SELECT * FROM subscriber_months
  QUALIFY ROW_NUMBER() OVER (PARTITION BY subscriber_id, bill_month
                             ORDER BY extracted_at DESC, row_id DESC) = 1
), charged AS (
  SELECT subscriber_id, bill_month, numbercustomerservicecalls AS calls,
         CASE WHEN isnan(totaldaycharge) OR isnan(totalevecharge) OR isnan(totalnightcharge)
                   OR isnan(totalintlcharge) THEN NULL
              ELSE totaldaycharge + totalevecharge + totalnightcharge + totalintlcharge END AS charge
  FROM latest
)
SELECT a.subscriber_id, a.bill_month,
       COUNT(*) AS months_seen,
       ANY_VALUE(a.charge) AS total_charge,
       AVG(b.charge) FILTER (b.bill_month < a.bill_month
                             AND b.bill_month >= a.bill_month - INTERVAL 3 MONTH) AS usual_charge,
       CAST(SUM(b.calls) FILTER (b.bill_month >= a.bill_month - INTERVAL 2 MONTH) AS BIGINT)
         AS service_calls_3m
FROM charged a JOIN charged b ON a.subscriber_id = b.subscriber_id AND b.bill_month <= a.bill_month
GROUP BY a.subscriber_id, a.bill_month
