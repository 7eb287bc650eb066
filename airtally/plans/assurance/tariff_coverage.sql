-- uses: known_subscribers, known_products, known_prices
WITH plans AS (
    SELECT rate_plan_id AS plan FROM subscriptions UNION SELECT rate_plan_id FROM rate_plans
), products AS (
    SELECT product_code AS product FROM product_catalog UNION SELECT product_code FROM rate_plans
), grid AS (
    SELECT plan, unnest((SELECT list(product) FROM products)) AS product FROM plans
), counted AS (
    SELECT *,
           (SELECT count(DISTINCT entry) FROM product_catalog AS entry
            WHERE product_code = product) AS product_rows,
           (SELECT count(DISTINCT entry) FROM rate_plans AS entry
            WHERE rate_plan_id = plan AND product_code = product) AS price_rows,
           (SELECT count(*) FROM known_subscribers
            WHERE rate_plan_id = plan AND status = 'active' AND subscription_type = 'postpaid')
               AS subscribers
    FROM grid
    WHERE plan IS NOT NULL AND product IS NOT NULL
)
SELECT plan AS rate_plan_id, product AS product_code,
       CASE WHEN product_rows = 0 THEN 'unknown_product'
            WHEN product_rows > 1 OR price_rows > 1 THEN 'conflict'
            WHEN coalesce(rate_type, '') NOT IN ('flat', 'tiered') THEN 'unknown_rate_type'
            WHEN price_rows = 0 THEN 'no_tariff'
            WHEN unit_price IS NULL OR free_units IS NULL
              OR (rate_type = 'tiered' AND (tier_threshold IS NULL OR tier_price IS NULL))
                 THEN 'incomplete'
            WHEN unit_price < 0 OR free_units < 0 OR tier_threshold < 0 OR tier_price < 0
                 THEN 'negative'
            WHEN rate_type = 'tiered' AND tier_threshold < free_units THEN 'inverted'
            ELSE 'ok' END AS finding,
       subscribers
FROM counted
LEFT JOIN known_products ON known_products.product_code = product
LEFT JOIN known_prices ON known_prices.rate_plan_id = plan AND known_prices.product_code = product
