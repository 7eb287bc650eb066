-- uses: mediated_messages
SELECT * EXCLUDE (received_ts)
FROM mediated_messages
QUALIFY record_id IS NULL
     OR row_number() OVER (PARTITION BY record_id ORDER BY received_ts, message_id) = 1
