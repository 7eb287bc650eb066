-- uses: rating_audit_trail
WITH split AS (
    SELECT *,
           CASE WHEN band = 'free' THEN billable_units WHEN band IS NULL THEN 0 ELSE free_units END
               AS in_free,
           CASE band WHEN 'base' THEN billable_units - free_units
                     WHEN 'tier' THEN greatest(tier_threshold - free_units, 0) ELSE 0 END AS in_base,
           if(band = 'tier', billable_units - in_free - in_base, 0) AS in_tier
    FROM rating_audit_trail
)
SELECT customer_id, date_trunc('month', event_ts)::DATE AS usage_month, rate_plan_id, product_code, unit,
       unit_price, tier_price,
       count(*) AS records,
       sum(billable_units)::DECIMAL(28, 6) AS units,
       sum(greatest(in_free, 0))::DECIMAL(28, 6) AS free_units,
       sum(in_base)::DECIMAL(28, 6) AS base_units,
       sum(in_tier)::DECIMAL(28, 6) AS tier_units,
       sum(least(in_free, 0))::DECIMAL(28, 6) AS negative_units,
       sum(if(split.cost IS NULL, billable_units, 0))::DECIMAL(28, 6) AS unpriced_units,
       sum(if(band = 'tier', billable_units - tier_threshold - in_tier, 0))::DECIMAL(28, 6) AS overlap_units,
       coalesce(sum(split.cost), 0)::DECIMAL(28, 6) AS cost,
       coalesce(overlap_units * (tier_price - unit_price), 0)::DECIMAL(28, 6) AS adjustment,
       (coalesce(sum(split.cost), 0) - adjustment - coalesce(round(base_units * unit_price, 6), 0)
            - coalesce(round(tier_units * tier_price, 6), 0))::DECIMAL(28, 6) AS rounding
FROM split
GROUP BY customer_id, usage_month, rate_plan_id, product_code, unit, unit_price, tier_price
