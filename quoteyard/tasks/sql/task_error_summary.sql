-- uses: lifecycle_events
SELECT task_type, coalesce(regexp_replace(error_message, '[0-9]+', '#', 'g'), '(none)') AS pattern,
    count(*) AS failures, count(DISTINCT task_id) AS tasks,
    count(DISTINCT coalesce(master_task_id, task_id)) AS roots,
    min(event_at) AS first_at, max(event_at) AS last_at,
    last(error_message ORDER BY event_seq) AS example
FROM lifecycle_events
WHERE kind = 'finished' AND success IS NOT TRUE
GROUP BY ALL
