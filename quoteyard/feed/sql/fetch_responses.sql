-- uses: queued_history_days
SELECT q.seq, q.task_id, q.url, q.request_date, r.body,
    CASE WHEN r.response_id IS NULL THEN 'no recording' ELSE r.error_message END AS error_message
FROM queued_history_days q
LEFT JOIN feed_responses r
    ON r.block_name = 'history.cursor' AND r.url = q.url AND r.trade_date::VARCHAR = q.request_date
QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY r.response_id DESC) = 1
