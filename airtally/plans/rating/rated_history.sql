-- uses: priced_usage
SELECT * FROM priced_usage WHERE scope = 'history'
