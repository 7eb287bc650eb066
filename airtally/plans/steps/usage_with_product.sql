-- uses: stored_usage, known_products
SELECT product_code, record_id, customer_id, unit, rate_type, description
FROM stored_usage LEFT JOIN known_products USING (product_code)
