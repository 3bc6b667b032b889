-- The first copy (earliest arrival) of each request.
SELECT * EXCLUDE (rk) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY received_at) AS rk FROM score_requests
) WHERE rk = 1
