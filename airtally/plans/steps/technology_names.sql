SELECT technology, count(*) AS records,
       CASE technology WHEN 'UMTS' THEN '3G' WHEN 'LTE' THEN '4G' WHEN 'NR' THEN '5G'
            ELSE technology END AS generation
FROM raw_cdrs
GROUP BY ALL
