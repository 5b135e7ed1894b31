-- uses: kept_waves, json_block_scan
-- The valid rows of the waves that are kept.
SELECT run_id, fetched_at, s.* EXCLUDE (reject_reason)
FROM json_block_scan s
JOIN read_responses USING (response_id)
JOIN kept_waves USING (run_id, task_id)
WHERE reject_reason IS NULL
