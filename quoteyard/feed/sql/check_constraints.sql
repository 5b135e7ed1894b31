-- uses: history_block_scan
SELECT response_id, row_pos, column_name, rule FROM row_violations WHERE block_name = 'history'
UNION ALL
SELECT response_id, row_pos, '*', 'duplicate_key'
FROM history_block_scan
QUALIFY row_number() OVER (
    PARTITION BY run_id, task_id, tradedate, secid, boardid ORDER BY response_id DESC, row_pos DESC
) > 1
