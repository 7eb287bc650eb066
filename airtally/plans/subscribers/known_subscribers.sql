-- One row per subscriber whose rows all agree.
SELECT *
FROM (SELECT DISTINCT * FROM subscriptions WHERE customer_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
