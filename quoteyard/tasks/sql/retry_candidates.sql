-- uses: lifecycle_events, decoded_messages
SELECT e.task_id, e.task_type, CASE kind WHEN 'started' THEN 'stuck' ELSE 'failed' END AS reason,
    error_message, event_at AS last_event_at,
    (SELECT count(*) FROM lifecycle_events WHERE task_id = e.task_id AND kind = 'started')
        AS attempts,
    header, message
FROM lifecycle_events e
LEFT JOIN decoded_messages m ON m.topic = 'tasks_topic' AND m.task_id = e.task_id
WHERE is_last AND (
    kind = 'finished' AND success IS NOT TRUE
    OR kind = 'started' AND event_at < TIMESTAMP '2024-07-31 23:00:00'
)
QUALIFY row_number() OVER (PARTITION BY e.task_id ORDER BY seq DESC) = 1
