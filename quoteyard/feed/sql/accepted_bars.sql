-- uses: history_block_scan, fetch_outcome
-- The valid bars of unbroken batches; the last of each key wins.
SELECT *,
    row_number() OVER (
        PARTITION BY tradedate, secid, boardid ORDER BY response_id DESC, row_pos DESC
    ) = 1 AS wins
FROM history_block_scan
SEMI JOIN (SELECT * FROM fetch_outcome WHERE success) USING (run_id, task_id)
