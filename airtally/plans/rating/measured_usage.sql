-- uses: repaired_records, late_winners
-- Cleaned records with their billable units, once for each scope in which they are rated. A scope
-- names the feeds that are rated together, and those of them that count towards the mean volume.
WITH scopes(scope, feed, in_mean) AS (
    VALUES ('history', 'history', true),
           ('files', 'files', true),
           ('history and files', 'history', true), ('history and files', 'files', true),
           ('history and messages', 'history', true), ('history and messages', 'messages', true),
           ('live', 'history', true), ('live', 'messages', false),
           ('files of any day', 'files', true), ('files of any day', 'stale files', true),
           ('history and later', 'history', true), ('history and later', 'later', true),
           ('closed books', 'history', true), ('closed books', 'files', true),
           ('closed books', 'later', true), ('closed books', 'corrections', true)
), kept AS (
    SELECT 'history' AS feed, * FROM cdr_history
    UNION ALL
    SELECT 'later', * FROM cdr_later
    UNION ALL
    SELECT 'corrections', * FROM late_winners
), cleaned AS (
    SELECT *,
           CASE record_type WHEN 'voice' THEN caller_id WHEN 'sms' THEN sender_id ELSE user_id END
               AS customer_id
    FROM kept
    UNION ALL BY NAME
    SELECT * EXCLUDE (fresh) REPLACE (if(fresh, feed, 'stale ' || feed) AS feed) FROM repaired_records
), volumes AS (
    SELECT *,
           try_cast(data_volume_mb::VARCHAR AS DECIMAL(18, 6)) AS volume,
           if(in_mean AND record_type = 'data' AND customer_id IS NOT NULL,
              volume::DECIMAL(28, 6) * 1000000, NULL)::HUGEINT AS millionths
    FROM cleaned JOIN scopes USING (feed)
    WHERE scope <> 'closed books' OR feed = 'corrections'
       OR NOT coalesce(record_id IN (SELECT record_id FROM late_winners), false)
), means AS (
    SELECT *,
           sum(millionths) OVER customer AS summed,
           nullif(count(millionths) OVER customer, 0) AS counted,
           ((sign(summed) * ((2 * abs(summed) + counted) // (2 * counted)))::DECIMAL(28, 0) * 0.000001)
               ::DECIMAL(18, 6) AS user_mean_mb
    FROM volumes
    WINDOW customer AS (PARTITION BY scope, customer_id)
)
SELECT * EXCLUDE (in_mean, millionths, summed, counted),
       date_trunc('month', event_ts)::DATE AS usage_month,
       CASE record_type WHEN 'voice' THEN greatest(duration_sec, 0) WHEN 'sms' THEN 1
            ELSE coalesce(volume, user_mean_mb, 0) END::DECIMAL(18, 6) AS billable_units,
       CASE WHEN record_type IN ('voice', 'sms') OR volume IS NOT NULL THEN 'recorded'
            WHEN user_mean_mb IS NULL THEN 'zero' ELSE 'mean' END AS units_source
FROM means
