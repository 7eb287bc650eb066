-- uses: judged_records
SELECT message_id, cdr_messages.received_ts, record_id,
       if(json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{'), reason, 'undecodable') AS reason,
       msg_value
FROM judged_records JOIN cdr_messages USING (message_id)
WHERE judged_records.reason IS NOT NULL
