SELECT 'subscriptions' AS lookup, customer_id AS lookup_key
FROM (SELECT DISTINCT * FROM subscriptions)
GROUP BY customer_id HAVING count(customer_id) > 1
UNION ALL
SELECT 'product_catalog', product_code
FROM (SELECT DISTINCT * FROM product_catalog)
GROUP BY product_code HAVING count(product_code) > 1
UNION ALL
SELECT 'rate_plans', rate_plan_id || '/' || product_code
FROM (SELECT DISTINCT * FROM rate_plans)
GROUP BY rate_plan_id, product_code HAVING count(rate_plan_id || product_code) > 1
