-- uses: priced_usage
WITH totals AS (
    SELECT received_ts::DATE AS received_date,
           count(*) AS records,
           count(*) FILTER (event_ts::DATE < received_ts::DATE) AS lost_records,
           coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost,
           coalesce(sum(cost) FILTER (event_ts::DATE < received_ts::DATE), 0)::DECIMAL(28, 6)
               AS lost_cost,
           coalesce(sum(cost) FILTER (event_ts::DATE + 1 = received_ts::DATE), 0)::DECIMAL(28, 6)
               AS next_day_cost
    FROM priced_usage
    WHERE scope = 'files of any day'
    GROUP BY ALL
)
SELECT *, lost_cost::DOUBLE / nullif(cost, 0)::DOUBLE AS lost_share FROM totals
