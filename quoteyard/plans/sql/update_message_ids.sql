-- uses: decoded_messages
WITH changes AS (
    SELECT task_id, arg_max(message_id, seq) AS entry
    FROM decoded_messages JOIN queue_deliveries USING (topic, seq)
    WHERE topic = 'tasks_topic' AND consumer_group = 'worker_1'
    GROUP BY task_id
)
SELECT t.* REPLACE (
    coalesce(entry, message_id) AS message_id,
    if(entry IS NULL, sys_updated, TIMESTAMP '2024-08-01') AS sys_updated
)
FROM task_registry t LEFT JOIN changes USING (task_id)
