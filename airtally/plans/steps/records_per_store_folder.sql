SELECT record_type, count(*) AS records FROM cdr_history GROUP BY ALL
