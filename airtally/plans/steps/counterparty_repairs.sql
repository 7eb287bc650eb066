-- uses: judged_records
SELECT other_party AS reported, count(*) AS records,
       if(other_valid, other_party, 'inconnu') AS stored
FROM judged_records
WHERE feed = 'files' AND record_type IN ('voice', 'sms')
GROUP BY ALL
