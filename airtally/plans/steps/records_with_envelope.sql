SELECT * FROM raw_cdrs WHERE record_type IS NOT NULL AND event_ts IS NOT NULL
