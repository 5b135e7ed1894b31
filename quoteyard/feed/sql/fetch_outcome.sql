-- uses: read_responses
SELECT run_id, task_id,
    count(*) AS responses,
    count(*) = count(block_rows) AS success,
    coalesce(sum(len(block_rows)) FILTER (is_page), 0)::BIGINT AS row_count,
    count(*) FILTER (is_page AND len(block_rows) = 0) > 0 AS end_flag,
    max(page_start + page_limit) FILTER (is_page) AS next_start,
    first(coalesce(error_message, 'unreadable body') ORDER BY response_id)
        FILTER (block_rows IS NULL) AS error_message
FROM (SELECT *, block_name <> 'history.cursor' AS is_page FROM read_responses)
GROUP BY run_id, task_id
