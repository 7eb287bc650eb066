-- uses: dated_usage
SELECT record_id, customer_id, product_code, billable_units, unit_price, cost,
       CASE WHEN cost IS NULL THEN 'unmatched' WHEN rating_status = 'needs_review' THEN 'imputed'
            ELSE 'rated' END AS rating_status,
       event_ts, tariff_date
FROM dated_usage
WHERE scope = 'history and later'
