-- Whether each incoming id really is stored, which the replay screen estimates.
SELECT record_id, count(*) AS arrivals,
       (record_id IN (SELECT record_id FROM cdr_history)) IS TRUE AS is_stored
FROM raw_cdrs
WHERE record_id IS NOT NULL
GROUP BY record_id
