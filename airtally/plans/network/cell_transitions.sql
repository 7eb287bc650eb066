-- uses: stored_usage
WITH steps AS (
    SELECT customer_id, lag(cell_id) OVER in_order AS from_cell, cell_id AS to_cell,
           (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER in_order)) / 1000000 AS gap_sec
    FROM (SELECT DISTINCT customer_id, event_ts, cell_id FROM stored_usage
          WHERE customer_id IS NOT NULL AND cell_id <> 'inconnu')
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_ts, cell_id)
)
SELECT from_cell, to_cell, count(*) AS moves, count(DISTINCT customer_id) AS movers,
       avg(gap_sec) AS mean_gap_sec
FROM steps
WHERE from_cell <> to_cell AND gap_sec <= 7200
GROUP BY ALL
