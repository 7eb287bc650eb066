SELECT record_type,
       if(record_type = 'data' AND (data_volume_mb IS NULL OR coalesce(session_duration_sec, -1) < 0),
          'needs_review', 'ready') AS rating_status,
       count(*) AS records
FROM raw_cdrs
WHERE record_type IN ('voice', 'sms', 'data')
GROUP BY ALL
