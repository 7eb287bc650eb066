-- uses: rated_history
WITH calls AS (
    SELECT *,
           CASE WHEN callee_id <> 'inconnu' THEN if(product_code = 'VOICE_INT', 1, 0) END AS went_abroad,
           coalesce(avg(went_abroad) OVER (PARTITION BY usage_month, customer_id),
                    avg(went_abroad) OVER (PARTITION BY usage_month, rate_plan_id),
                    avg(went_abroad) OVER (PARTITION BY usage_month), 0.5) AS share_abroad
    FROM rated_history
    WHERE record_type = 'voice'
), doubtful AS (
    SELECT calls.*, try_cast(base + (billable_units - origin) * slope AS DECIMAL(18, 6)) - cost AS loss
    FROM calls
    LEFT JOIN tariff_bands
           ON tariff = 'current' AND plan = rate_plan_id AND product = 'VOICE_INT'
          AND billable_units > low AND billable_units <= high
    WHERE callee_id = 'inconnu'
)
SELECT usage_month, rate_plan_id,
       count(DISTINCT customer_id) AS customers,
       count(*) AS calls,
       coalesce(sum(loss), 0)::DECIMAL(28, 6) AS worst_loss,
       coalesce(sum(loss * share_abroad), 0) AS likely_loss
FROM doubtful
GROUP BY ALL
