-- uses: lifecycle_events
WITH roots AS (
    SELECT DISTINCT task_id AS root
    FROM lifecycle_events
    WHERE kind = 'finished' AND parent_task_id IS NULL AND success AND NOT end_flag
)
SELECT root AS master_task_id,
    count(*) FILTER (is_last) AS descendants,
    count(*) FILTER (is_last AND kind = 'finished' AND success) AS succeeded,
    count(*) FILTER (is_last AND kind = 'finished' AND success IS NOT TRUE) AS failed,
    count(*) FILTER (is_last AND kind <> 'finished') AS unfinished,
    CASE WHEN count(*) FILTER (kind = 'finished' AND success AND end_flag IS NOT FALSE) > 0
        THEN 'DONE' ELSE 'SPAWN SUBTASKS' END AS status,
    CASE WHEN failed > 0 THEN 'ERROR' WHEN unfinished = 0 THEN 'DONE' ELSE 'SPAWN SUBTASKS' END
        AS strict_status
FROM roots LEFT JOIN lifecycle_events e ON e.master_task_id = root
GROUP BY root
