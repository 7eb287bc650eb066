-- The history with each record's originator, counterparty, month and usable volume.
SELECT *,
       CASE record_type WHEN 'voice' THEN caller_id WHEN 'sms' THEN sender_id ELSE user_id END
           AS customer_id,
       nullif(CASE record_type WHEN 'voice' THEN callee_id WHEN 'sms' THEN receiver_id END, 'inconnu')
           AS other_party,
       date_trunc('month', event_ts)::DATE AS usage_month,
       try_cast(data_volume_mb::VARCHAR AS DECIMAL(18, 6)) AS volume
FROM cdr_history
