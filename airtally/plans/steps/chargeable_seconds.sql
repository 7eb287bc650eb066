SELECT record_id, caller_id AS customer_id, product_code, duration_sec,
       greatest(duration_sec, 0) AS charged_sec
FROM cdr_history
WHERE record_type = 'voice'
