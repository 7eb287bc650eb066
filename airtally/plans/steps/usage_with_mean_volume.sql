-- uses: measured_usage
SELECT customer_id, record_id, product_code, record_type, data_volume_mb, user_mean_mb
FROM measured_usage
WHERE scope = 'history'
