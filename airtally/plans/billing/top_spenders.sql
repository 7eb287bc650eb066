-- uses: rated_history
WITH spenders AS (
    SELECT usage_month, region, customer_id, sum(cost)::DECIMAL(28, 6) AS spend
    FROM rated_history
    GROUP BY ALL
    HAVING spend > 0
)
SELECT usage_month, region,
       (row_number() OVER (market ORDER BY spend DESC, customer_id))::INTEGER AS place,
       customer_id, spend,
       spend::DOUBLE / (sum(spend) OVER market)::DOUBLE AS revenue_share
FROM spenders
WINDOW market AS (PARTITION BY usage_month, region)
QUALIFY place <= 10
