-- uses: stored_usage
-- The customers who get a churn score, and whether they did fall silent.
SELECT customer_id,
       count(*) FILTER (event_ts::DATE BETWEEN '2023-11-08' AND '2023-12-05') AS recent_records,
       count(*) FILTER (event_ts::DATE BETWEEN '2023-12-06' AND '2024-01-02') = 0 AS churned
FROM stored_usage
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING recent_records > 0
