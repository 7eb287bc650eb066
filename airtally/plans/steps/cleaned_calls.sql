-- uses: mediate_batch
SELECT * EXCLUDE (sender_id, receiver_id, user_id, data_volume_mb, session_duration_sec)
FROM mediate_batch
WHERE record_type = 'voice'
