-- uses: rate_usage
SELECT * FROM rate_usage ORDER BY ALL LIMIT 20
