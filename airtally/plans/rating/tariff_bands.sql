-- uses: known_products, known_prices, load_product_catalog, load_rate_plans
-- The current and the next tariff as straight pieces. Units above "low" and up to "high" cost
-- base + (units - origin) * slope.
WITH terms AS (
    SELECT 'current' AS tariff, known_prices.*, rate_type
    FROM known_prices JOIN known_products USING (product_code)
    UNION ALL BY NAME
    SELECT 'next' AS tariff, plans.*, rate_type
    FROM load_rate_plans AS plans JOIN load_product_catalog AS products USING (product_code)
    WHERE plans.verdict = 'accepted' AND products.verdict = 'accepted'
), priced AS (
    SELECT tariff, rate_plan_id, product_code, rate_type, unit_price, tier_price,
           free_units::DECIMAL(24, 6) AS free, tier_threshold::DECIMAL(24, 6) AS threshold,
           100000000000000000::DECIMAL(24, 6) AS unlimited
    FROM terms
    WHERE rate_type IN ('flat', 'tiered')
)
SELECT tariff, rate_plan_id AS plan, product_code AS product, 'free' AS band,
       -unlimited AS low, free AS high, 0 AS base, free AS origin, 0::DECIMAL(9, 6) AS slope
FROM priced
UNION ALL
SELECT tariff, rate_plan_id, product_code, 'base',
       coalesce(free, -unlimited), if(rate_type = 'flat', unlimited, threshold), 0, free, unit_price
FROM priced
UNION ALL
SELECT tariff, rate_plan_id, product_code, 'tier',
       greatest(free, threshold), unlimited, (threshold - free) * unit_price, threshold, tier_price
FROM priced
WHERE rate_type = 'tiered'
