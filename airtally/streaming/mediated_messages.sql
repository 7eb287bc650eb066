-- uses: repaired_records
-- The cleaned record of each usable message, with the message's id and time of arrival.
SELECT * EXCLUDE (feed, fresh, customer_id)
FROM repaired_records
WHERE feed = 'messages' AND fresh
