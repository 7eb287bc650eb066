-- uses: rated_history
WITH priced AS (
    SELECT customer_id, rate_plan_id AS current_plan, product_code, billable_units,
           count(*) OVER customer AS records, sum(cost) OVER customer AS paid
    FROM rated_history
    WHERE cost IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_id)
), offers AS (
    SELECT *, try_cast(base + (billable_units - origin) * slope AS DECIMAL(18, 6)) AS offered
    FROM priced
    JOIN tariff_bands
      ON tariff = 'current' AND product = product_code
     AND billable_units > low AND billable_units <= high
), quotes AS (
    SELECT customer_id, current_plan, paid, plan, sum(offered) AS quoted
    FROM offers
    GROUP BY ALL
    HAVING count(offered) = max(records)
)
SELECT customer_id, current_plan,
       paid::DECIMAL(28, 6) AS current_cost,
       (count(*) OVER (PARTITION BY customer_id))::INTEGER AS candidates,
       plan AS best_plan,
       quoted::DECIMAL(28, 6) AS best_cost,
       (paid - quoted)::DECIMAL(28, 6) AS saving
FROM quotes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY quoted, plan <> current_plan, plan) = 1
