-- uses: measured_usage, known_subscribers, tariff_bands
-- The usage of active postpaid subscribers in every scope, priced under the current tariff.
SELECT measured_usage.* EXCLUDE (rating_status), rate_plan_id, region, activation_date,
       unit_price, free_units, tier_threshold, tier_price, band,
       measured_usage.rating_status AS stored_status,
       try_cast(base + (billable_units - origin) * slope AS DECIMAL(18, 6)) AS cost,
       CASE WHEN cost IS NULL THEN 'unmatched' WHEN stored_status = 'needs_review' THEN 'imputed'
            ELSE 'rated' END AS rating_status
FROM measured_usage
JOIN known_subscribers USING (customer_id)
LEFT JOIN known_prices USING (rate_plan_id, product_code)
LEFT JOIN tariff_bands
       ON tariff = 'current' AND plan = rate_plan_id AND product = product_code
      AND billable_units > low AND billable_units <= high
WHERE status = 'active' AND subscription_type = 'postpaid'
