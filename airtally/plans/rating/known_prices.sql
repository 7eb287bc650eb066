-- One row per plan and product whose tariff rows all agree.
SELECT *
FROM (SELECT DISTINCT * FROM rate_plans WHERE rate_plan_id IS NOT NULL AND product_code IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY rate_plan_id, product_code) = 1
