-- The data records outside the training set of the volume model, with their baseline estimate.
WITH records AS (
    SELECT *, (isfinite(data_volume_mb) AND data_volume_mb >= 0) IS TRUE AS usable,
           usable AND event_ts::DATE < DATE '2023-12-15' AS training
    FROM cdr_history
    WHERE record_type = 'data'
), means AS (
    SELECT user_id, avg(data_volume_mb) AS mean_mb FROM records WHERE training GROUP BY ALL
)
SELECT record_id, user_id, event_ts, data_volume_mb, usable AS held_out,
       coalesce(mean_mb, 0) AS baseline_mb
FROM records LEFT JOIN means USING (user_id)
WHERE NOT training
