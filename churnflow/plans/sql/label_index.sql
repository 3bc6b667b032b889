-- 1.0 for 'Yes', 0.0 for 'No'; other rows left out.
SELECT row_id, CASE WHEN churn = 'Yes' THEN 1.0 ELSE 0.0 END AS label FROM subscriber_months WHERE churn IN ('Yes', 'No')
