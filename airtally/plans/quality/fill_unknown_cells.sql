-- uses: stored_usage
WITH sightings AS (
    SELECT customer_id, event_ts AS seen_ts, min(cell_id) AS seen_in
    FROM stored_usage
    WHERE cell_id <> 'inconnu'
    GROUP BY ALL
)
SELECT record_id, lost.customer_id, event_ts,
       if(seen_ts >= event_ts - INTERVAL 6 HOURS, seen_in, NULL) AS filled_cell_id,
       if(seen_ts >= event_ts - INTERVAL 6 HOURS, seen_ts, NULL) AS source_ts
FROM (SELECT * FROM stored_usage WHERE cell_id = 'inconnu') AS lost
ASOF LEFT JOIN sightings ON lost.customer_id = sightings.customer_id AND event_ts >= seen_ts
