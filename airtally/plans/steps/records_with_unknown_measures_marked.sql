SELECT * REPLACE (if(session_duration_sec < 0, NULL, session_duration_sec) AS session_duration_sec)
FROM raw_cdrs
