-- uses: repaired_records
SELECT * EXCLUDE (feed, fresh, message_id, received_ts, customer_id, rating_status),
       received_ts, rating_status
FROM repaired_records
WHERE feed = 'files' AND fresh
