-- uses: lifecycle_events
WITH completions AS (
    SELECT master_task_id AS task_id, max(event_seq) AS completed_at
    FROM lifecycle_events
    WHERE kind = 'finished' AND success AND end_flag IS NOT FALSE
    GROUP BY master_task_id
)
SELECT task_id, parent_task_id, master_task_id,
    CASE
        WHEN completed_at > event_seq THEN 'DONE'
        WHEN kind = 'created' THEN 'NEW'
        WHEN kind = 'started' THEN 'PROGRESS'
        WHEN success IS NOT TRUE THEN 'ERROR'
        WHEN end_flag IS FALSE AND parent_task_id IS NULL THEN 'SPAWN SUBTASKS'
        ELSE 'DONE'
    END AS status,
    CASE WHEN status = 'ERROR' THEN error_message END AS error_message,
    greatest(event_seq, completed_at) AS status_seq
FROM lifecycle_events LEFT JOIN completions USING (task_id)
WHERE is_last
