WITH voice AS (
    SELECT DISTINCT *, event_ts::DATE AS call_date FROM cdr_history WHERE record_type = 'voice'
)
SELECT caller_id, call_date,
       count(*) AS calls,
       count(DISTINCT nullif(callee_id, 'inconnu')) AS callees,
       count(DISTINCT nullif(cell_id, 'inconnu')) AS cells,
       sum(greatest(duration_sec, 0))::BIGINT AS call_sec
FROM voice AS placed
WHERE caller_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM voice AS received
                  WHERE received.callee_id = placed.caller_id AND received.call_date = placed.call_date)
GROUP BY caller_id, call_date
HAVING calls >= 15 AND 2 * callees >= calls AND cells <= 1
