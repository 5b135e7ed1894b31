-- uses: history_block_scan
SELECT * EXCLUDE (sys_created, sys_updated, response_id, row_pos, run_id, task_id),
    response_id AS source_response_id
FROM (SELECT * FROM securities_hist UNION ALL BY NAME SELECT * FROM history_block_scan)
QUALIFY row_number() OVER (
    PARTITION BY tradedate, secid, boardid ORDER BY response_id DESC NULLS LAST, row_pos DESC
) = 1
