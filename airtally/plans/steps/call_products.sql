-- uses: judged_records
SELECT callee_id, count(*) AS records,
       if(other_valid AND callee_id NOT LIKE '212%',
          'VOICE_INT', 'VOICE_NAT') AS product_code
FROM judged_records
WHERE feed = 'files' AND record_type = 'voice'
GROUP BY ALL
