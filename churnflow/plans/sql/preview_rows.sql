-- The first 20 rows by row_id.
SELECT * FROM subscriber_months ORDER BY row_id LIMIT 20
