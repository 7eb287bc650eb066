-- uses: priced_usage
SELECT record_id, customer_id, product_code, billable_units, unit_price, cost, rating_status
FROM priced_usage
WHERE scope = 'history and messages'
