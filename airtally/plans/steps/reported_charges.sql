-- uses: rate_usage
SELECT * FROM rate_usage
