-- uses: message_members
WITH fields AS (
    SELECT message_id,
           map(list(json_key), list(content)) AS texts,
           map(list(json_key), list(CASE WHEN json_type IN ('BIGINT', 'UBIGINT')
                                         THEN try_cast(content AS INTEGER) END)) AS integers,
           map(list(json_key), list(CASE WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                         THEN try_cast(content AS DOUBLE) END)) AS numbers
    FROM message_members
    GROUP BY message_id
)
SELECT message_id,
       texts['record_ID'] AS record_id,
       texts['record_type'] AS record_type,
       CASE WHEN regexp_matches(texts['timestamp'], '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d')
            THEN try_cast(texts['timestamp'] AS TIMESTAMPTZ) END AS event_ts,
       texts['cell_id'] AS cell_id,
       texts['technology'] AS technology,
       texts['caller_id'] AS caller_id,
       texts['callee_id'] AS callee_id,
       integers['duration_sec'] AS duration_sec,
       texts['sender_id'] AS sender_id,
       texts['receiver_id'] AS receiver_id,
       texts['user_id'] AS user_id,
       numbers['data_volume_mb'] AS data_volume_mb,
       integers['session_duration_sec'] AS session_duration_sec,
       texts['product_code'] AS product_code
FROM cdr_messages LEFT JOIN fields USING (message_id)
