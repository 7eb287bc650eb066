-- uses: usage_with_plan, known_prices
SELECT rate_plan_id, product_code, customer_id, record_id,
       unit_price, free_units, tier_threshold, tier_price
FROM usage_with_plan LEFT JOIN known_prices USING (rate_plan_id, product_code)
