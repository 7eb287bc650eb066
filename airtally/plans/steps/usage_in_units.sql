-- uses: measured_usage
SELECT record_id, customer_id, product_code, billable_units, units_source
FROM measured_usage
WHERE scope = 'history'
