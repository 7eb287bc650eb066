-- All values of each product in ascending order, among which the estimated quantiles must lie.
WITH measured AS (
    SELECT *,
           CASE record_type WHEN 'voice' THEN duration_sec WHEN 'data' THEN data_volume_mb END AS units
    FROM cdr_history
)
SELECT record_type, product_code, list(units ORDER BY units) AS sorted_units
FROM measured
WHERE isfinite(units) AND units >= 0
GROUP BY ALL
