-- uses: rated_history
WITH calls AS (
    SELECT rate_plan_id, product_code, billable_units, cost,
           (ceil(billable_units / 60) * 60)::DECIMAL(18, 6) AS rounded
    FROM rated_history
    WHERE record_type = 'voice' AND cost IS NOT NULL
), both_ways AS (
    SELECT *, try_cast(base + (rounded - origin) * slope AS DECIMAL(18, 6)) AS rounded_cost
    FROM calls
    JOIN tariff_bands
      ON tariff = 'current' AND plan = rate_plan_id AND product = product_code
     AND rounded > low AND rounded <= high
)
SELECT rate_plan_id, product_code,
       count(*) AS calls,
       sum(billable_units)::BIGINT AS actual_sec,
       sum(rounded)::BIGINT AS rounded_sec,
       sum(cost)::DECIMAL(28, 6) AS cost_by_second,
       sum(rounded_cost)::DECIMAL(28, 6) AS cost_by_minute,
       (cost_by_minute - cost_by_second)::DECIMAL(28, 6) AS cost_change
FROM both_ways
WHERE rounded_cost IS NOT NULL
GROUP BY rate_plan_id, product_code
