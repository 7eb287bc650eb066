-- uses: subscriber_states
WITH openings AS (
    SELECT * FROM subscriber_states
    QUALIFY (activation_date, subscription_type, status, region, rate_plan_id) IS DISTINCT FROM
            lag((activation_date, subscription_type, status, region, rate_plan_id))
                OVER (PARTITION BY customer_id ORDER BY file_date NULLS FIRST)
)
SELECT * EXCLUDE (file_date),
       (row_number() OVER timeline)::INTEGER AS version_no,
       file_date AS valid_from,
       lead(file_date) OVER timeline AS valid_to
FROM openings
WINDOW timeline AS (PARTITION BY customer_id ORDER BY file_date NULLS FIRST)
