-- uses: usage_with_mean_volume
SELECT *,
       coalesce(try_cast(data_volume_mb::VARCHAR AS DECIMAL(18, 6)), user_mean_mb, 0) AS imputed_mb
FROM usage_with_mean_volume
WHERE record_type = 'data'
