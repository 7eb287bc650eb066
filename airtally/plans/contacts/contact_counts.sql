-- uses: stored_usage
-- How often each known number called or texted each other one.
SELECT customer_id AS src, other_party AS dst, count(*) AS weight
FROM stored_usage
WHERE customer_id NOT IN ('inconnu', other_party)
GROUP BY ALL
