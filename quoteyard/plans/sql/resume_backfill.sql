-- uses: expand_date_range, queued_history_days
SELECT d.task_id, engine, market, trade_date,
    CASE WHEN count(q.seq) = 0 THEN 'not_spawned' WHEN count(e.kind) > 0 THEN 'failed'
        ELSE 'unfinished' END AS reason
FROM expand_date_range d
LEFT JOIN queued_history_days q
    ON q.parent_task_id = d.task_id AND q.request_date = trade_date::VARCHAR
LEFT JOIN task_events e ON e.task_id = q.task_id AND e.kind = 'finished'
GROUP BY d.task_id, engine, market, trade_date
HAVING count(*) FILTER (e.success) = 0
