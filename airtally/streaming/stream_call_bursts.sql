-- uses: timely_records
WITH calls AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, event_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM timely_records
    WHERE feed = 'files' AND record_type = 'voice'
)
SELECT caller_id, window_start,
       count(*) AS calls,
       count(*) FILTER (product_code = 'VOICE_INT') AS international_calls,
       sum(duration_sec)::BIGINT AS call_sec
FROM calls
GROUP BY ALL
HAVING count(*) >= 6
