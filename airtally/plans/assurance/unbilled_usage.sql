-- uses: stored_usage, known_subscribers
SELECT stored_usage.customer_id,
       CASE WHEN listed.customer_id IS NULL THEN 'unknown'
            WHEN account.customer_id IS NULL THEN 'conflict'
            WHEN status IS DISTINCT FROM 'active' THEN 'not_active'
            ELSE 'not_postpaid' END AS reason,
       count(*) AS records,
       coalesce(sum(duration_sec) FILTER (record_type = 'voice' AND duration_sec > 0), 0)::BIGINT
           AS voice_sec,
       count(*) FILTER (record_type = 'sms') AS texts,
       coalesce(sum(volume) FILTER (record_type = 'data'), 0)::DECIMAL(28, 6) AS data_mb,
       max(event_ts) AS last_ts
FROM stored_usage
LEFT JOIN (SELECT DISTINCT customer_id FROM subscriptions) AS listed
       ON listed.customer_id = stored_usage.customer_id
LEFT JOIN known_subscribers AS account ON account.customer_id = stored_usage.customer_id
WHERE (status = 'active' AND subscription_type = 'postpaid') IS NOT TRUE
GROUP BY ALL
