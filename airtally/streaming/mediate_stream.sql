-- uses: mediated_messages
SELECT * EXCLUDE (message_id, received_ts) FROM mediated_messages
