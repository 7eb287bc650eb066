-- uses: timely_records
SELECT date_trunc('hour', event_ts) AS window_start, cell_id,
       count(*) FILTER (record_type = 'voice') AS calls,
       count(*) FILTER (record_type = 'sms') AS texts,
       count(*) FILTER (record_type = 'data') AS data_sessions,
       coalesce(sum(duration_sec), 0)::BIGINT AS call_sec,
       coalesce(sum(try_cast(data_volume_mb::VARCHAR AS DECIMAL(18, 6))), 0)::DECIMAL(28, 6)
           AS data_mb
FROM timely_records
WHERE feed = 'files'
GROUP BY ALL
