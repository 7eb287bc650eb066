-- uses: rated_history
SELECT record_id, customer_id, product_code, billable_units, unit_price, cost, rating_status
FROM rated_history
