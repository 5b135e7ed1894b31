-- uses: kept_waves, feed_rows
SELECT run_id, wave, response_id, row_pos,
    row_number() OVER (PARTITION BY run_id ORDER BY wave, page_start, response_id, row_pos) - 1
        AS row_no,
    cells[1] AS secid
FROM feed_rows JOIN kept_waves USING (run_id, task_id)
WHERE block_name = 'securities'
