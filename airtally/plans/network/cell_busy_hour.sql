-- uses: distinct_calls
WITH pieces AS (
    SELECT *,
           unnest(range(epoch_us(date_trunc('hour', make_timestamp(began))), ended, 3600000000))
               AS hour_began
    FROM distinct_calls
    WHERE cell_id <> 'inconnu'
), hours AS (
    SELECT cell_id, make_timestamp(hour_began) AS hour_start, count(*) AS calls,
           sum(least(ended, hour_began + 3600000000) - greatest(began, hour_began))::DECIMAL(28, 0)
               * 0.000001 AS call_sec
    FROM pieces
    GROUP BY ALL
)
SELECT cell_id, hour_start::DATE AS traffic_date, hour(hour_start)::INTEGER AS busy_hour, calls,
       call_sec::DOUBLE / 3600 AS erlangs,
       (sum(call_sec) OVER cell_day)::DECIMAL(28, 6) AS day_sec
FROM hours
WINDOW cell_day AS (PARTITION BY cell_id, hour_start::DATE)
QUALIFY row_number() OVER (cell_day ORDER BY call_sec DESC, hour_start) = 1
