-- uses: subscriber_states
WITH latest AS (
    SELECT * FROM subscriber_states
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_date DESC NULLS LAST) = 1
), unchanged AS (
    SELECT * EXCLUDE (file_date) FROM latest INTERSECT SELECT * FROM known_subscribers
)
SELECT * EXCLUDE (file_date), file_date AS last_file_date,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM known_subscribers) THEN 'inserted'
            WHEN customer_id IN (SELECT customer_id FROM unchanged) THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM latest
