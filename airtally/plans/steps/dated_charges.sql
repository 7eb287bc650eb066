-- uses: rated_history
SELECT record_id, customer_id, product_code, billable_units, unit_price, cost, rating_status,
       record_type, event_ts, rate_plan_id
FROM rated_history
