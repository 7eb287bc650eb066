-- uses: csv_fields
WITH lines AS (
    SELECT * FROM csv_fields WHERE source = 'tariff' AND file_name = 'next_plans.csv'
), typed AS (
    SELECT line_id, f[1] AS rate_plan_id, f[2] AS product_code, f[3] AS service_type,
           try_cast(regexp_extract(f[4], '^-?[0-9.]+$') AS DECIMAL(9, 6)) AS unit_price,
           try_cast(regexp_extract(f[5], '^[+-]?[0-9]+$') AS INTEGER) AS free_units,
           try_cast(regexp_extract(f[6], '^[+-]?[0-9]+$') AS INTEGER) AS tier_threshold,
           try_cast(regexp_extract(f[7], '^-?[0-9.]+$') AS DECIMAL(9, 6)) AS tier_price
    FROM lines
    WHERE len(f) = 7 AND f[1] IS NOT NULL AND f[2] IS NOT NULL
      AND (f[4] IS NULL) = (unit_price IS NULL) AND (f[5] IS NULL) = (free_units IS NULL)
      AND (f[6] IS NULL) = (tier_threshold IS NULL) AND (f[7] IS NULL) = (tier_price IS NULL)
), sound AS (
    SELECT *,
           CASE WHEN count(DISTINCT (service_type, unit_price, free_units, tier_threshold, tier_price))
                     OVER same_key > 1 THEN 'conflict'
                WHEN line_id > min(line_id) OVER same_key THEN 'repeat'
                ELSE 'accepted' END AS verdict
    FROM typed
    WINDOW same_key AS (PARTITION BY rate_plan_id, product_code)
)
SELECT line_id, sound.* EXCLUDE (line_id, verdict), coalesce(verdict, 'malformed') AS verdict
FROM lines LEFT JOIN sound USING (line_id)
