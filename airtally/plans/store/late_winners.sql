-- uses: repaired_records
-- For each record id in the late part of the file feed, the change that counts.
SELECT * EXCLUDE (feed, fresh, message_id, received_ts, customer_id)
FROM repaired_records
WHERE feed = 'files' AND record_id IS NOT NULL
  AND event_ts::DATE BETWEEN DATE '2023-10-01' AND DATE '2024-01-02'
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY received_ts DESC, record_type DESC, event_ts DESC, cell_id DESC, technology DESC,
             caller_id DESC, callee_id DESC, duration_sec DESC, sender_id DESC, receiver_id DESC,
             user_id DESC, data_volume_mb DESC, session_duration_sec DESC, product_code DESC,
             rating_status DESC) = 1
