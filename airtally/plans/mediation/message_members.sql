-- The top-level keys of each message that is a JSON object; of a repeated key, the last value.
SELECT message_id, received_ts, member.key AS json_key, member.type AS json_type,
       member.value ->> '$' AS content
FROM cdr_messages,
     json_each(CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
                    THEN msg_value END) AS member
QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
