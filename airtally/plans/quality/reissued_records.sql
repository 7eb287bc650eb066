-- uses: stored_usage
SELECT customer_id, record_type, event_ts, records, record_ids, first_record_id, last_record_id
FROM (
    SELECT * EXCLUDE (record_id),
           count(*) AS records, count(DISTINCT record_id) AS record_ids,
           min(record_id) AS first_record_id, max(record_id) AS last_record_id
    FROM stored_usage
    GROUP BY ALL
)
WHERE record_ids >= 2
