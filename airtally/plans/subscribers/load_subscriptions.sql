-- uses: csv_fields
WITH lines AS (
    SELECT * FROM csv_fields WHERE source = 'extract'
), sound AS (
    SELECT line_id, f[1] AS customer_id, try_cast(f[2] AS DATE) AS activation_date,
           f[3] AS subscription_type, f[4] AS status, f[5] AS region, f[6] AS rate_plan_id,
           CASE WHEN count(DISTINCT f) OVER same_key > 1 THEN 'conflict'
                WHEN line_id > min(line_id) OVER same_key THEN 'repeat'
                ELSE 'accepted' END AS verdict
    FROM lines
    WHERE len(f) = 6 AND f[1] IS NOT NULL
      AND (f[2] IS NULL OR strftime(try_cast(f[2] AS DATE), '%Y-%m-%d') = f[2])
    WINDOW same_key AS (PARTITION BY file_date, f[1])
)
SELECT line_id, file_date, sound.* EXCLUDE (line_id, verdict),
       coalesce(verdict, 'malformed') AS verdict
FROM lines LEFT JOIN sound USING (line_id)
