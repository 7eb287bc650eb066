-- uses: usage_with_prices, known_products
SELECT product_code, usage_with_prices.* EXCLUDE (product_code), unit, rate_type, description
FROM usage_with_prices LEFT JOIN known_products USING (product_code)
