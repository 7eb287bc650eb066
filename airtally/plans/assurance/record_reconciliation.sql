-- uses: judged_records, priced_usage
WITH priced AS (
    SELECT * FROM priced_usage WHERE scope = 'files'
), outcomes AS (
    SELECT received_ts, rating_status AS outcome, cost FROM priced
    UNION ALL
    SELECT received_ts, coalesce(reason, 'ineligible'), NULL
    FROM judged_records
    WHERE feed = 'files'
      AND (reason IS NOT NULL OR customer_id NOT IN (SELECT customer_id FROM priced))
)
SELECT received_ts::DATE AS received_date, outcome, count(*) AS records,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost
FROM outcomes
GROUP BY ALL
