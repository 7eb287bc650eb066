-- uses: mediate_batch
SELECT * EXCLUDE (caller_id, callee_id, duration_sec, user_id, data_volume_mb, session_duration_sec)
FROM mediate_batch
WHERE record_type = 'sms'
