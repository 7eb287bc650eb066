-- uses: mediate_batch
SELECT * FROM mediate_batch
