-- uses: late_winners
SELECT *, 'kept' AS merge_action FROM cdr_history ANTI JOIN late_winners USING (record_id)
UNION ALL
SELECT *, 'updated' FROM late_winners SEMI JOIN cdr_history USING (record_id)
UNION ALL
SELECT *, 'inserted' FROM late_winners ANTI JOIN cdr_history USING (record_id)
