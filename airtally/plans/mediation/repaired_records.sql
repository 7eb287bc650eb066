-- uses: judged_records
-- The billable records of both feeds, cleaned. Those from before the cut-off are not "fresh".
WITH billable AS (
    SELECT *,
           CASE WHEN other_valid THEN other_party
                ELSE 'inconnu' END AS repaired_party
    FROM judged_records
    WHERE record_type IN ('voice', 'sms', 'data')
      AND event_ts IS NOT NULL
      AND customer_valid
      AND (record_type <> 'voice' OR duration_sec > 0)
)
SELECT feed, reason IS NULL AS fresh, message_id, received_ts, customer_id,
       record_id, record_type, event_ts,
       coalesce(cell_id, 'inconnu') AS cell_id,
       CASE technology WHEN 'UMTS' THEN '3G' WHEN 'LTE' THEN '4G' WHEN 'NR' THEN '5G'
            ELSE coalesce(technology, '4G') END AS technology,
       if(record_type = 'voice', caller_id, NULL) AS caller_id,
       if(record_type = 'voice', repaired_party, NULL) AS callee_id,
       if(record_type = 'voice', duration_sec, NULL) AS duration_sec,
       if(record_type = 'sms', sender_id, NULL) AS sender_id,
       if(record_type = 'sms', repaired_party, NULL) AS receiver_id,
       if(record_type = 'data', user_id, NULL) AS user_id,
       if(record_type = 'data', data_volume_mb, NULL) AS data_volume_mb,
       if(record_type = 'data' AND session_duration_sec >= 0, session_duration_sec, NULL)
           AS session_duration_sec,
       CASE WHEN record_type = 'data' THEN product_code
            WHEN record_type = 'sms' THEN 'SMS_STD'
            WHEN repaired_party = 'inconnu' OR repaired_party LIKE '212%' THEN 'VOICE_NAT'
            ELSE 'VOICE_INT' END AS product_code,
       CASE WHEN record_type = 'data'
             AND (data_volume_mb IS NULL OR coalesce(session_duration_sec, -1) < 0)
            THEN 'needs_review' ELSE 'ready' END AS rating_status
FROM billable
