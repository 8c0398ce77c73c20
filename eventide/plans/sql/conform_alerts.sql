-- Testers' alerts and whether they conform to the Alert record.
SELECT check_id, user_id, transaction_id, code, message,
       CASE WHEN user_id IS NULL THEN 'missing_user_id' END AS reason
FROM alert_checks
