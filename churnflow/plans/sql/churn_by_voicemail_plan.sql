-- Rows per voicemail plan value and churn value.
SELECT voicemailplan, churn, COUNT(*) AS plan_count
FROM subscriber_months
GROUP BY voicemailplan, churn
