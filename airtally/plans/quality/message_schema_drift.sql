-- uses: message_members
SELECT json_key,
       CASE WHEN json_type = 'VARCHAR' THEN 'string'
            WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type) END AS json_kind,
       count(*) AS messages,
       min(received_ts) AS first_seen,
       max(received_ts) AS last_seen,
       json_key IN ('record_ID', 'record_type', 'timestamp', 'cell_id', 'technology', 'caller_id',
                    'callee_id', 'duration_sec', 'sender_id', 'receiver_id', 'user_id',
                    'data_volume_mb', 'session_duration_sec', 'product_code') AS declared
FROM message_members
GROUP BY ALL
