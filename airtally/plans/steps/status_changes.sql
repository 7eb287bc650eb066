-- uses: rated_history
SELECT stored_status AS mediation_status, rating_status, count(*) AS records,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost
FROM rated_history
GROUP BY ALL
