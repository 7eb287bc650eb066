-- uses: judged_records
SELECT customer_id, count(*) AS records, customer_valid AS valid
FROM judged_records
WHERE feed = 'files'
GROUP BY ALL
