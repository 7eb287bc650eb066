-- uses: stored_usage
-- The four shares by which customers are segmented.
SELECT customer_id,
       count(*) FILTER (record_type = 'sms') / count(*) AS sms_share,
       count(*) FILTER (record_type = 'data') / count(*) AS data_share,
       count(*) FILTER (product_code = 'VOICE_INT') / count(*) AS international_share,
       count(*) FILTER (hour(event_ts) < 6) / count(*) AS night_share
FROM stored_usage
GROUP BY customer_id
HAVING count(customer_id) >= 10
