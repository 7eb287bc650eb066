-- uses: rated_history
SELECT customer_id, usage_month, rate_plan_id,
       count(*) AS records,
       count(*) FILTER (rating_status = 'imputed') AS imputed_records,
       count(*) FILTER (rating_status = 'unmatched') AS unmatched_records,
       coalesce(sum(cost) FILTER (record_type = 'voice'), 0)::DECIMAL(28, 6) AS voice_cost,
       coalesce(sum(cost) FILTER (record_type = 'sms'), 0)::DECIMAL(28, 6) AS sms_cost,
       coalesce(sum(cost) FILTER (record_type NOT IN ('voice', 'sms')), 0)::DECIMAL(28, 6)
           AS data_cost,
       (voice_cost + sms_cost + data_cost)::DECIMAL(28, 6) AS total_cost,
       round(total_cost, 2)::DECIMAL(24, 2) AS amount_due
FROM rated_history
GROUP BY customer_id, usage_month, rate_plan_id
