-- uses: known_subscribers
SELECT customer_id, rate_plan_id
FROM known_subscribers
WHERE status = 'active' AND subscription_type = 'postpaid'
