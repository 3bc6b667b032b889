-- One row per distinct row.
SELECT DISTINCT * FROM subscriber_months
