-- uses: timely_records
WITH calls AS (
    SELECT * FROM timely_records
    WHERE feed = 'messages' AND record_type = 'voice' AND callee_id NOT IN ('inconnu', caller_id)
)
SELECT placed.message_id, back.message_id AS return_message_id, placed.caller_id, placed.callee_id,
       placed.event_ts, placed.duration_sec,
       back.event_ts AS return_ts, back.duration_sec AS return_duration_sec
FROM calls AS placed
JOIN calls AS back
  ON back.caller_id = placed.callee_id AND back.callee_id = placed.caller_id
 AND back.event_ts > placed.event_ts AND back.event_ts <= placed.event_ts + INTERVAL 15 MINUTES
