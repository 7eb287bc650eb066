-- uses: decode_cdrs
-- The records of both feeds, with the first mediation check that each fails.
WITH arrived AS (
    SELECT 'files' AS feed, * FROM raw_cdrs
    UNION ALL BY NAME
    SELECT 'messages' AS feed, decode_cdrs.*, received_ts
    FROM decode_cdrs JOIN cdr_messages USING (message_id)
), parties AS (
    SELECT *,
           CASE record_type WHEN 'voice' THEN caller_id WHEN 'sms' THEN sender_id ELSE user_id END
               AS customer_id,
           CASE record_type WHEN 'voice' THEN callee_id WHEN 'sms' THEN receiver_id END
               AS other_party,
           regexp_full_match(customer_id,
               '(2126|2127)[0-9]{8}|(33|34|966|971)[0-9]{9}|(1|7|39|44|81)[0-9]{10}|49[0-9]{11}'
           ) AS customer_valid,
           regexp_full_match(other_party,
               '(2126|2127)[0-9]{8}|(33|34|966|971)[0-9]{9}|(1|7|39|44|81)[0-9]{10}|49[0-9]{11}'
           ) AS other_valid
    FROM arrived
)
SELECT *,
       CASE WHEN record_type IS NULL OR event_ts IS NULL THEN 'no_envelope'
            WHEN event_ts < TIMESTAMPTZ '2024-01-03 00:00:00+00' THEN 'stale'
            WHEN record_type NOT IN ('voice', 'sms', 'data') THEN 'unknown_type'
            WHEN customer_id IS NULL THEN 'no_originator'
            WHEN NOT customer_valid THEN 'invalid_originator'
            WHEN record_type = 'voice' AND coalesce(duration_sec, 0) <= 0 THEN 'bad_duration'
       END AS reason
FROM parties
