-- uses: judged_records
-- The kept records outside the training set of the technology model, with their true generation.
SELECT record_id, customer_id, event_ts,
       CASE WHEN technology IN ('2G', '3G', '4G', '5G') THEN technology
            WHEN technology = 'UMTS' THEN '3G' WHEN technology = 'LTE' THEN '4G'
            WHEN technology = 'NR' THEN '5G' END AS actual
FROM judged_records
WHERE feed = 'files' AND reason IS NULL AND (actual IS NULL OR event_ts::DATE >= DATE '2024-01-24')
