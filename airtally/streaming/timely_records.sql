-- uses: repaired_records
-- The cleaned records of both feeds that arrived within a day of their event.
SELECT *
FROM repaired_records
WHERE fresh AND received_ts BETWEEN event_ts AND event_ts + INTERVAL 24 HOURS
