WITH fields AS (
    SELECT record_type, received_ts,
           unnest(map_entries(MAP {
               'record_id': record_id, 'event_ts': event_ts::VARCHAR, 'cell_id': cell_id,
               'technology': technology, 'caller_id': caller_id, 'callee_id': callee_id,
               'duration_sec': duration_sec::VARCHAR, 'sender_id': sender_id,
               'receiver_id': receiver_id, 'user_id': user_id,
               'data_volume_mb': if(data_volume_mb = 0, '0', data_volume_mb::VARCHAR),
               'session_duration_sec': session_duration_sec::VARCHAR, 'product_code': product_code
           }), recursive := true)
    FROM raw_cdrs
)
SELECT record_type, key AS field_name,
       count(*) AS records,
       count(*) - count(value) AS null_values,
       count(*) FILTER (value = '') AS empty_values,
       count(DISTINCT value) AS distinct_values,
       count(*) FILTER (
           CASE WHEN key IN ('caller_id', 'callee_id', 'sender_id', 'receiver_id', 'user_id')
                     THEN NOT regexp_full_match(value,
                         '(2126|2127)[0-9]{8}|(33|34|966|971)[0-9]{9}|(1|7|39|44|81)[0-9]{10}|49[0-9]{11}')
                WHEN key IN ('duration_sec', 'data_volume_mb', 'session_duration_sec')
                     THEN try_cast(value AS DOUBLE) < 0
                WHEN key = 'event_ts' THEN try_cast(value AS TIMESTAMPTZ) > received_ts END
       ) AS invalid_values
FROM fields
GROUP BY ALL
