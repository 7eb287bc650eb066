-- uses: mediate_batch
SELECT * EXCLUDE (caller_id, callee_id, duration_sec, sender_id, receiver_id)
FROM mediate_batch
WHERE record_type = 'data'
