-- Rows per service-call count and churn value, in the analyst's order.
SELECT numbercustomerservicecalls, churn, COUNT(*) AS churn_count
FROM subscriber_months
GROUP BY numbercustomerservicecalls, churn
ORDER BY numbercustomerservicecalls ASC NULLS FIRST, churn DESC NULLS FIRST,
         churn_count ASC NULLS FIRST
