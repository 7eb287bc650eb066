SELECT (row_number() OVER (
           PARTITION BY record_type
           ORDER BY record_id, event_ts, cell_id, technology, caller_id, callee_id, duration_sec,
                    sender_id, receiver_id, user_id, data_volume_mb, session_duration_sec,
                    product_code, rating_status
       ))::INTEGER AS row_no, *
FROM cdr_history
QUALIFY row_no <= 20
