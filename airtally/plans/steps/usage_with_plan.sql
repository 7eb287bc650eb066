-- uses: stored_usage, subscriber_plans
SELECT customer_id, record_id, product_code, rate_plan_id
FROM stored_usage JOIN subscriber_plans USING (customer_id)
