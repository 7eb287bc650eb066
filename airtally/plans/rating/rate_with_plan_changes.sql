-- uses: measured_usage, subscription_versions, tariff_bands
SELECT record_id, customer_id, product_code, billable_units, unit_price,
       try_cast(base + (billable_units - origin) * slope AS DECIMAL(18, 6)) AS cost,
       CASE WHEN cost IS NULL THEN 'unmatched' WHEN rating_status = 'needs_review' THEN 'imputed'
            ELSE 'rated' END AS rating_status,
       event_ts, rate_plan_id, version_no
FROM measured_usage
JOIN subscription_versions USING (customer_id)
LEFT JOIN known_prices USING (rate_plan_id, product_code)
LEFT JOIN tariff_bands
       ON tariff = 'current' AND plan = rate_plan_id AND product = product_code
      AND billable_units > low AND billable_units <= high
WHERE scope = 'files' AND status = 'active' AND subscription_type = 'postpaid'
  AND coalesce(valid_from <= event_ts::DATE, true) AND coalesce(event_ts::DATE < valid_to, true)
