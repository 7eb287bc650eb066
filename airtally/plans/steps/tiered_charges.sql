-- uses: rating_audit_trail
SELECT record_id, customer_id, product_code, billable_units, free_units, unit_price,
       tier_threshold, tier_price, cost
FROM rating_audit_trail
WHERE rate_type = 'tiered'
