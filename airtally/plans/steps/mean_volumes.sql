-- uses: measured_usage
SELECT DISTINCT customer_id, user_mean_mb
FROM measured_usage
WHERE scope = 'history' AND record_type = 'data' AND customer_id IS NOT NULL
