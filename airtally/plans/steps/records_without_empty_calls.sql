SELECT * FROM raw_cdrs WHERE record_type IS DISTINCT FROM 'voice' OR duration_sec > 0
