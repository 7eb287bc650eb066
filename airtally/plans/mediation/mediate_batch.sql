-- uses: repaired_records
SELECT * EXCLUDE (feed, fresh, message_id, received_ts, customer_id)
FROM repaired_records
WHERE feed = 'files' AND fresh
