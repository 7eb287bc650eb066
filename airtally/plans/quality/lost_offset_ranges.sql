SELECT topic_partition,
       lag(msg_offset) OVER by_offset + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing,
       lag(received_ts) OVER by_offset AS before_ts,
       received_ts AS after_ts
FROM cdr_messages
WINDOW by_offset AS (PARTITION BY topic_partition ORDER BY msg_offset)
QUALIFY missing > 0
