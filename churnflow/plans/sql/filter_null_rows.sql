-- Rows whose evening charge is null.
SELECT * FROM subscriber_months WHERE totalevecharge IS NULL
