-- uses: priced_usage
SELECT message_id, event_ts, record_id, customer_id, product_code, billable_units, unit_price, cost,
       rating_status
FROM priced_usage
WHERE scope = 'live' AND feed = 'messages'
