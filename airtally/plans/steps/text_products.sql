SELECT product_code, count(*) AS records, 'SMS_STD' AS assigned
FROM raw_cdrs
WHERE record_type = 'sms'
GROUP BY product_code
