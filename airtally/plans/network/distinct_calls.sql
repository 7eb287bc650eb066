-- Each call that lasted, once, with its start and end in microseconds.
SELECT cell_id, epoch_us(event_ts) AS began, began + duration_sec::BIGINT * 1000000 AS ended
FROM (SELECT DISTINCT * FROM cdr_history WHERE record_type = 'voice' AND duration_sec > 0)
