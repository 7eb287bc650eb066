-- uses: rated_history
WITH pooled AS (
    SELECT record_id, customer_id, product_code, event_ts, billable_units, rate_plan_id,
           (sum(greatest(billable_units, 0)) OVER (
               PARTITION BY customer_id, product_code, usage_month
               ORDER BY event_ts, record_id NULLS LAST, billable_units ROWS UNBOUNDED PRECEDING
           ))::DECIMAL(24, 6) AS used,
           used - greatest(billable_units, 0) AS used_before
    FROM rated_history
)
SELECT record_id, customer_id, product_code, event_ts, billable_units,
       used::DECIMAL(28, 6) AS used_units,
       try_cast(round(later.base + (used - later.origin) * later.slope, 6)
                - round(earlier.base + (used_before - earlier.origin) * earlier.slope, 6)
                AS DECIMAL(18, 6)) AS cost
FROM pooled
LEFT JOIN tariff_bands AS later
       ON later.tariff = 'current' AND later.plan = rate_plan_id AND later.product = product_code
      AND used > later.low AND used <= later.high
LEFT JOIN tariff_bands AS earlier
       ON earlier.tariff = 'current' AND earlier.plan = rate_plan_id AND earlier.product = product_code
      AND used_before > earlier.low AND used_before <= earlier.high
