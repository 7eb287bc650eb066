-- uses: stored_usage, known_subscribers
WITH totals AS (
    SELECT customer_id, rate_plan_id,
           count(*) FILTER (record_type = 'voice') AS calls,
           count(*) FILTER (record_type = 'sms') AS texts,
           count(*) FILTER (record_type = 'data') AS data_sessions,
           sum(if(record_type = 'voice', greatest(duration_sec, 0), 0))::BIGINT AS voice_sec,
           count(DISTINCT event_ts::DATE)::INTEGER AS active_days,
           (sum(volume) FILTER (record_type = 'data') * 1000000)::HUGEINT AS summed,
           nullif(count(volume) FILTER (record_type = 'data'), 0) AS counted,
           max(event_ts) AS last_ts
    FROM known_subscribers
    LEFT JOIN (SELECT * FROM stored_usage WHERE event_ts::DATE < DATE '2024-01-03') USING (customer_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (summed, counted, last_ts),
       ((sign(summed) * ((2 * abs(summed) + counted) // (2 * counted)))::DECIMAL(28, 0) * 0.000001)
           ::DECIMAL(18, 6) AS mean_mb,
       last_ts,
       (DATE '2024-01-03' - last_ts::DATE)::INTEGER AS idle_days
FROM totals
