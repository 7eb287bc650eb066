-- uses: csv_fields
WITH lines AS (
    SELECT * FROM csv_fields WHERE source = 'tariff' AND file_name = 'next_catalog.csv'
), sound AS (
    SELECT line_id, f[1] AS product_code, f[2] AS service_type, f[3] AS unit, f[4] AS rate_type,
           f[5] AS description,
           CASE WHEN count(DISTINCT f) OVER same_key > 1 THEN 'conflict'
                WHEN line_id > min(line_id) OVER same_key THEN 'repeat'
                ELSE 'accepted' END AS verdict
    FROM lines
    WHERE len(f) = 5 AND f[1] IS NOT NULL
    WINDOW same_key AS (PARTITION BY f[1])
)
SELECT line_id, sound.* EXCLUDE (line_id, verdict), coalesce(verdict, 'malformed') AS verdict
FROM lines LEFT JOIN sound USING (line_id)
