-- uses: priced_usage
SELECT customer_id, usage_month, product_code,
       count(*) AS records,
       count(*) - count(cost) AS unmatched_records,
       sum(billable_units)::DECIMAL(28, 6) AS units,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost,
       max(event_ts) AS last_ts
FROM priced_usage
WHERE scope = 'live'
GROUP BY ALL
