-- uses: stored_usage
SELECT other_party AS phone_number, count(*) AS contacts,
       (sum(contacts) OVER ())::BIGINT AS total_contacts
FROM stored_usage
WHERE other_party IS NOT NULL
GROUP BY other_party
QUALIFY contacts * 500 >= total_contacts
