-- uses: measured_usage, known_subscribers, subscription_versions
-- uses: known_products, known_prices, load_product_catalog, load_rate_plans
-- Billed usage priced under the catalog and the rate plans in force on its day. The closed books take
-- the subscriber's version of that day; the other scope takes today's subscribers.
WITH billed AS (
    SELECT measured_usage.*, rate_plan_id, status, subscription_type
    FROM measured_usage JOIN known_subscribers USING (customer_id)
    WHERE scope = 'history and later'
    UNION ALL
    SELECT measured_usage.*, rate_plan_id, status, subscription_type
    FROM measured_usage JOIN subscription_versions USING (customer_id)
    WHERE scope = 'closed books'
      AND coalesce(valid_from <= event_ts::DATE, true) AND coalesce(event_ts::DATE < valid_to, true)
), changes AS (
    SELECT min(file_date) FILTER (file_name = 'next_catalog.csv') AS catalog_day,
           min(file_date) FILTER (file_name = 'next_plans.csv') AS plans_day
    FROM tariff_lines
), dated AS (
    SELECT billed.*, plans_day,
           coalesce(event_ts::DATE >= catalog_day, false) AS next_catalog,
           coalesce(event_ts::DATE >= plans_day, false) AS next_plans,
           billable_units::DECIMAL(24, 6) AS units
    FROM billed, changes
    WHERE status = 'active' AND subscription_type = 'postpaid'
), products AS (
    SELECT false AS next_catalog, product_code, rate_type FROM known_products
    UNION ALL
    SELECT true, product_code, rate_type FROM load_product_catalog WHERE verdict = 'accepted'
), prices AS (
    SELECT false AS next_plans, * FROM known_prices
    UNION ALL BY NAME
    SELECT true AS next_plans, * FROM load_rate_plans WHERE verdict = 'accepted'
)
SELECT dated.*, unit_price, if(next_plans, plans_day, NULL) AS tariff_date,
       try_cast(CASE WHEN NOT coalesce(rate_type IN ('flat', 'tiered'), false) THEN NULL
                     WHEN units <= free_units THEN 0
                     WHEN rate_type = 'flat' OR units <= tier_threshold THEN (units - free_units) * unit_price
                     ELSE (tier_threshold::DECIMAL(24, 6) - free_units) * unit_price
                          + (units - tier_threshold) * tier_price END AS DECIMAL(18, 6)) AS cost
FROM dated
LEFT JOIN products USING (next_catalog, product_code)
LEFT JOIN prices USING (next_plans, rate_plan_id, product_code)
