-- uses: stored_usage, known_subscribers
SELECT date_trunc('week', event_ts)::DATE AS week_start, region, technology,
       count(*) AS records,
       count(DISTINCT customer_id) AS originators,
       records / sum(records) OVER (PARTITION BY week_start, region) AS record_share
FROM stored_usage LEFT JOIN known_subscribers USING (customer_id)
GROUP BY week_start, region, technology
