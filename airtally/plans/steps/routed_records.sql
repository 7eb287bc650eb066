SELECT * REPLACE (
           if(record_type = 'voice', caller_id, NULL) AS caller_id,
           if(record_type = 'voice', callee_id, NULL) AS callee_id,
           if(record_type = 'voice', duration_sec, NULL) AS duration_sec,
           if(record_type = 'sms', sender_id, NULL) AS sender_id,
           if(record_type = 'sms', receiver_id, NULL) AS receiver_id,
           if(record_type = 'data', user_id, NULL) AS user_id,
           if(record_type = 'data', data_volume_mb, NULL) AS data_volume_mb,
           if(record_type = 'data', session_duration_sec, NULL) AS session_duration_sec,
           if(record_type = 'data', product_code, NULL) AS product_code)
FROM raw_cdrs
WHERE record_type IN ('voice', 'sms', 'data')
