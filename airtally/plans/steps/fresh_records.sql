SELECT * FROM raw_cdrs WHERE event_ts::DATE >= DATE '2024-01-03'
