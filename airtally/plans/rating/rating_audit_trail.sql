-- uses: rated_history
SELECT record_id, customer_id, product_code, billable_units, unit_price, cost, rating_status,
       record_type, event_ts, rate_plan_id, unit, rate_type, free_units, tier_threshold, tier_price,
       user_mean_mb, units_source,
       if(cost IS NULL, NULL, band) AS band,
       CASE WHEN data_volume_mb IS NULL OR duration_sec IS NULL THEN 'imputed'
            WHEN cost IS NULL THEN 'unmatched' ELSE 'rated' END AS legacy_status
FROM rated_history LEFT JOIN known_products USING (product_code)
