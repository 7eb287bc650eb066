-- uses: distinct_calls
WITH steps AS (
    SELECT began AS instant, 1 AS change FROM distinct_calls
    UNION ALL
    SELECT ended, -1 FROM distinct_calls
    UNION ALL
    SELECT unnest(range(epoch_us(make_timestamp(began)::DATE), ended, 86400000000)), 0
    FROM distinct_calls
), levels AS (
    SELECT make_timestamptz(instant) AS moment,
           sum(sum(change)) OVER (ORDER BY instant) AS running,
           count(*) FILTER (change = 1) AS started
    FROM steps
    GROUP BY instant
)
SELECT moment::DATE AS traffic_date,
       max(running)::BIGINT AS peak_calls,
       first(moment ORDER BY running DESC, moment) AS peak_ts,
       sum(started)::BIGINT AS calls_started
FROM levels
GROUP BY ALL
HAVING peak_calls > 0
