-- uses: planned_pages, history_block_scan
SELECT url, trade_date, page_start, b.* EXCLUDE (response_id, run_id, task_id)
FROM planned_pages JOIN history_block_scan b USING (response_id)
