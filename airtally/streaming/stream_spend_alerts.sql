-- uses: priced_usage
WITH running AS (
    SELECT *,
           sum(coalesce(cost, 0))
               OVER (PARTITION BY customer_id, usage_month ORDER BY received_ts, message_id) AS spend
    FROM priced_usage
    WHERE scope = 'live' AND feed = 'messages'
)
SELECT customer_id, usage_month, spend_level, message_id, received_ts, spend::DECIMAL(28, 6) AS spend
FROM running JOIN (VALUES (10), (50), (200)) AS levels(spend_level) ON spend >= spend_level
QUALIFY row_number() OVER (
    PARTITION BY customer_id, usage_month, spend_level ORDER BY received_ts, message_id) = 1
