-- Each event of a task's life once; is_last marks the task's latest.
SELECT *, event_seq = max(event_seq) OVER (PARTITION BY task_id) AS is_last
FROM (SELECT DISTINCT * FROM task_events WHERE kind IN ('created', 'started', 'finished'))
