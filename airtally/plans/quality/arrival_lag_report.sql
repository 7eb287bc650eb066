WITH lags AS (
    SELECT received_ts::DATE AS received_date,
           event_ts::DATE < received_date AS late,
           floor((epoch_us(received_ts) - epoch_us(event_ts)) * 0.000001)::BIGINT AS lag_sec
    FROM raw_cdrs
    WHERE event_ts IS NOT NULL
)
SELECT received_date,
       count(*) AS records,
       count(*) FILTER (lag_sec < 0) AS future_dated,
       count(*) FILTER (late) AS past_cutoff,
       count(*) FILTER (late AND lag_sec < 3600) AS just_missed,
       list(lag_sec ORDER BY lag_sec)[(50 * count(*) + 99) // 100] AS median_lag_sec,
       list(lag_sec ORDER BY lag_sec)[(95 * count(*) + 99) // 100] AS p95_lag_sec,
       max(lag_sec) AS max_lag_sec
FROM lags
GROUP BY received_date
