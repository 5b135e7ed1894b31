-- uses: read_responses
-- Each element of each readable block, with its values as text.
SELECT * EXCLUDE (element), element ->> '$[*]' AS cells
FROM (
    SELECT response_id, run_id, task_id, block_name, page_start, fetched_at,
        (generate_subscripts(block_rows, 1) - 1)::INT AS row_pos, unnest(block_rows) AS element
    FROM read_responses
)
