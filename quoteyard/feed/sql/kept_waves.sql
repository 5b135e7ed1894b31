-- uses: read_responses
WITH waves AS (
    SELECT run_id, task_id,
        row_number() OVER (PARTITION BY run_id ORDER BY min(page_start), task_id) - 1 AS wave,
        count(*) > count(block_rows) AS failed,
        count(*) FILTER (len(block_rows) = 0) > 0 AS ended
    FROM read_responses
    WHERE block_name = 'securities'
    GROUP BY run_id, task_id
)
SELECT run_id, task_id, wave::INT AS wave
FROM waves w
WHERE NOT failed AND NOT EXISTS (
    SELECT 1 FROM waves e WHERE e.run_id = w.run_id AND e.wave < w.wave AND (e.failed OR e.ended)
)
