-- uses: decoded_messages
SELECT * FROM task_registry
UNION ALL BY NAME
SELECT task_id, parent_task_id, 'NEW' AS status, topic, message, header,
    TIMESTAMP '2024-08-01' AS sys_created
FROM decoded_messages ANTI JOIN task_registry USING (task_id)
WHERE topic = 'tasks_topic' AND parent_task_id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY task_id)
