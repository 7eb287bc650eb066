-- uses: decode_cdrs, mediate_stream
SELECT 'messages' AS metric, count(*) AS records FROM cdr_messages
UNION ALL
SELECT 'accepted', count(*) FROM decode_cdrs
WHERE record_type IS NOT NULL AND event_ts >= TIMESTAMPTZ '2024-01-03 00:00:00+00'
UNION ALL
SELECT 'voice', count(*) FROM mediate_stream WHERE record_type = 'voice'
UNION ALL
SELECT 'sms', count(*) FROM mediate_stream WHERE record_type = 'sms'
UNION ALL
SELECT 'data', count(*) FROM mediate_stream WHERE record_type = 'data'
UNION ALL
SELECT 'needs_review', count(*) FROM mediate_stream WHERE rating_status = 'needs_review'
