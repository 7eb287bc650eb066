SELECT count(*) AS records
FROM raw_cdrs
WHERE record_type IS NOT NULL AND event_ts::DATE >= DATE '2024-01-03'
