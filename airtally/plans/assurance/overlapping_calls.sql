WITH calls AS (
    SELECT DISTINCT caller_id, callee_id, duration_sec,
           epoch_us(event_ts) AS began, began + duration_sec::BIGINT * 1000000 AS ended
    FROM cdr_history
    WHERE record_type = 'voice' AND caller_id IS NOT NULL AND duration_sec > 0
), neighbours AS (
    SELECT *,
           max(ended) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until,
           lead(began) OVER in_order AS next_began
    FROM calls
    WINDOW in_order AS (PARTITION BY caller_id ORDER BY began, ended, callee_id)
)
SELECT caller_id,
       count(*) AS calls,
       count(*) FILTER (busy_until > began OR next_began < ended) AS overlapping,
       sum(duration_sec)::BIGINT AS call_sec,
       (sum(greatest(0, ended - greatest(began, busy_until)))::DECIMAL(28, 0) * 0.000001)
           ::DECIMAL(28, 6) AS busy_sec
FROM neighbours
GROUP BY caller_id
HAVING overlapping > 0
