-- Rows whose voicemail plan is the empty string.
SELECT * FROM subscriber_months WHERE voicemailplan = ''
