-- Distinct requests with an on-time copy per market and hour of sending.
SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, sent_at) + INTERVAL 1 HOUR AS window_end,
       market, COUNT(DISTINCT request_id) AS requests
FROM score_requests WHERE received_at - sent_at <= INTERVAL 2 HOUR
GROUP BY 1, 2, market
