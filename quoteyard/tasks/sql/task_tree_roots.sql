-- Walks down from the tops; a task that is never reached hangs under a cycle.
WITH RECURSIVE reached AS (
    SELECT t.task_id, t.task_id AS root_task_id, 0 AS depth, t.parent_task_id IS NOT NULL AS broken
    FROM task_registry t ANTI JOIN task_registry p ON p.task_id = t.parent_task_id
    UNION ALL
    SELECT c.task_id, root_task_id, depth + 1, broken
    FROM reached r JOIN task_registry c ON c.parent_task_id = r.task_id
)
SELECT task_id, root_task_id, depth, coalesce(broken, true) AS broken
FROM task_registry LEFT JOIN reached USING (task_id)
