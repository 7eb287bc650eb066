-- uses: rated_history
WITH daily AS (
    SELECT customer_id, event_ts::DATE AS usage_date, coalesce(sum(cost), 0)::DECIMAL(28, 6) AS spent
    FROM rated_history
    GROUP BY ALL
)
SELECT today.customer_id, today.usage_date, today.spent AS day_cost,
       sum(earlier.spent)::DECIMAL(28, 6) AS prior_cost,
       count(*)::INTEGER AS prior_days
FROM daily AS today
JOIN daily AS earlier
  ON earlier.customer_id = today.customer_id
 AND earlier.usage_date BETWEEN today.usage_date - 28 AND today.usage_date - 1
GROUP BY today.customer_id, today.usage_date, today.spent
HAVING day_cost >= 20 AND prior_days >= 3 AND 28 * day_cost > 10 * prior_cost
