-- uses: judged_records
SELECT record_type, customer_id, count(*) AS records
FROM judged_records
WHERE feed = 'files'
GROUP BY ALL
