-- uses: probe_totals
WITH batches AS (
    SELECT run_id, task_id,
        count(*) > count(block_rows) AS failed,
        count(block_rows) FILTER (block_name = 'history') AS pages,
        coalesce(sum(len(block_rows)) FILTER (block_name = 'history'), 0)::BIGINT AS received
    FROM read_responses
    GROUP BY run_id, task_id
)
SELECT run_id, task_id, engine, market, trade_date, total, pages, received,
    CASE
        WHEN failed OR total IS NULL THEN 'failed'
        WHEN received < total THEN 'short'
        WHEN received > total THEN 'excess'
        WHEN total = 0 THEN 'closed'
        ELSE 'complete'
    END AS verdict
FROM probe_totals JOIN batches USING (run_id, task_id)
QUALIFY response_id = min(response_id) OVER (PARTITION BY run_id, task_id)
