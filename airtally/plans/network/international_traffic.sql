-- uses: stored_usage
SELECT usage_month, country_code,
       count(*) FILTER (record_type = 'voice') AS calls,
       count(*) FILTER (record_type = 'sms') AS texts,
       sum(if(record_type = 'voice', greatest(duration_sec, 0), 0))::BIGINT AS call_sec,
       count(DISTINCT customer_id) AS originators
FROM stored_usage
JOIN (VALUES ('1', 10), ('7', 10), ('33', 9), ('34', 9), ('39', 10), ('44', 10), ('49', 11),
             ('81', 10), ('966', 9), ('971', 9)) AS countries(country_code, digits)
  ON starts_with(other_party, country_code) AND length(other_party) = length(country_code) + digits
WHERE regexp_full_match(other_party, '[0-9]+')
GROUP BY ALL
