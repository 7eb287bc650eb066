-- uses: judged_records
SELECT * EXCLUDE (feed, message_id, customer_id, other_party, customer_valid, other_valid, reason)
FROM judged_records
WHERE feed = 'files' AND customer_id IS NOT NULL
