-- uses: stored_usage, known_subscribers
WITH erased AS (
    SELECT customer_id FROM known_subscribers WHERE status = 'closed' AND customer_id <> 'inconnu'
)
SELECT * EXCLUDE (customer_id, other_party, usage_month, volume)
         REPLACE (if(caller_id IN (FROM erased), 'inconnu', caller_id) AS caller_id,
                  if(callee_id IN (FROM erased), 'inconnu', callee_id) AS callee_id,
                  if(sender_id IN (FROM erased), 'inconnu', sender_id) AS sender_id,
                  if(receiver_id IN (FROM erased), 'inconnu', receiver_id) AS receiver_id,
                  if(user_id IN (FROM erased), 'inconnu', user_id) AS user_id)
FROM stored_usage ANTI JOIN erased USING (customer_id)
