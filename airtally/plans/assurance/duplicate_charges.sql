-- uses: rated_history
SELECT customer_id, record_id,
       count(*) AS copies,
       count(DISTINCT billable_units) AS unit_versions,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS billed,
       coalesce(min(cost), 0)::DECIMAL(28, 6) AS due,
       (billed - due)::DECIMAL(28, 6) AS refund
FROM rated_history
GROUP BY customer_id, record_id
HAVING count(record_id) >= 2
