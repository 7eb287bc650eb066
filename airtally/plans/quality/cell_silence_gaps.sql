SELECT cell_id,
       lag(event_ts) OVER (PARTITION BY cell_id ORDER BY event_ts) AS silent_from,
       event_ts AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS gap_sec
FROM cdr_history
WHERE cell_id <> 'inconnu' AND event_ts::DATE BETWEEN DATE '2023-10-01' AND DATE '2024-01-02'
QUALIFY gap_sec >= 86400
