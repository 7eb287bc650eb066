-- uses: known_subscribers, load_subscriptions
-- Each subscriber's opening row, without a date, and every accepted row of the extracts.
SELECT * FROM known_subscribers
UNION ALL BY NAME
SELECT * EXCLUDE (line_id, verdict) FROM load_subscriptions WHERE verdict = 'accepted'
