-- uses: mediate_batch
SELECT record_type, count(*) AS records FROM mediate_batch GROUP BY ALL
