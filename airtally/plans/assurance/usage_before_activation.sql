-- uses: rated_history
SELECT customer_id, activation_date,
       min(event_ts) AS first_ts,
       (activation_date - first_ts::DATE)::INTEGER AS days_early,
       count(*) AS records,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost
FROM rated_history
WHERE event_ts::DATE < activation_date
GROUP BY customer_id, activation_date
