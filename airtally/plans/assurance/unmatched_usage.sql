-- uses: rated_history
SELECT rated.rate_plan_id, rated.product_code,
       CASE WHEN products.product_code IS NULL THEN 'unknown_product'
            WHEN coalesce(rate_type, '') NOT IN ('flat', 'tiered') THEN 'unknown_rate_type'
            WHEN prices.rate_plan_id IS NULL THEN 'no_tariff'
            ELSE 'incomplete_tariff' END AS reason,
       count(*) AS records,
       count(DISTINCT customer_id) AS customers,
       sum(billable_units)::DECIMAL(28, 6) AS units,
       min(event_ts) AS first_ts,
       max(event_ts) AS last_ts
FROM rated_history AS rated
LEFT JOIN known_products AS products ON products.product_code = rated.product_code
LEFT JOIN known_prices AS prices
       ON prices.rate_plan_id = rated.rate_plan_id AND prices.product_code = rated.product_code
WHERE cost IS NULL
GROUP BY ALL
