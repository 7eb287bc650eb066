-- uses: timely_records
WITH paused AS (
    SELECT *,
           event_ts > lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts)
                      + INTERVAL 30 MINUTES AS after_pause
    FROM timely_records
    WHERE feed = 'files'
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY event_ts) AS spell
    FROM paused
)
SELECT customer_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(*) FILTER (record_type = 'voice') AS calls,
       count(*) FILTER (record_type = 'sms') AS texts,
       count(*) FILTER (record_type = 'data') AS data_sessions
FROM numbered
GROUP BY customer_id, spell
