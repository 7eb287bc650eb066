-- uses: stored_usage
WITH parts AS (
    SELECT DISTINCT *, event_ts + to_seconds(greatest(session_duration_sec, 0)) AS end_ts
    FROM stored_usage
    WHERE record_type = 'data' AND user_id IS NOT NULL
), openings AS (
    SELECT DISTINCT user_id, event_ts AS session_start
    FROM parts AS opening
    WHERE NOT EXISTS (SELECT 1 FROM parts AS earlier
                      WHERE earlier.user_id = opening.user_id AND earlier.event_ts < opening.event_ts
                        AND earlier.end_ts + INTERVAL 60 SECONDS >= opening.event_ts)
)
SELECT parts.user_id, session_start,
       max(end_ts) AS session_end,
       count(*) AS records,
       count(*) - count(volume) AS unknown_volumes,
       sum(volume)::DECIMAL(28, 6) AS volume_mb
FROM parts ASOF JOIN openings ON parts.user_id = openings.user_id AND event_ts >= session_start
GROUP BY ALL
