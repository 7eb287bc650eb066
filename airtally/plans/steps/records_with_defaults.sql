SELECT * REPLACE (
           coalesce(cell_id, 'inconnu') AS cell_id,
           coalesce(technology, '4G') AS technology,
           if(record_type = 'voice' AND callee_id IS NULL, 'inconnu', callee_id) AS callee_id,
           if(record_type = 'sms' AND receiver_id IS NULL, 'inconnu', receiver_id) AS receiver_id)
FROM raw_cdrs
