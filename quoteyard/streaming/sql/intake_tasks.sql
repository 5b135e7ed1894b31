-- uses: decoded_messages
WITH requests AS (
    SELECT task_id, count(*) AS sent, arg_min(message, seq) AS message,
        arg_max(message_id, seq) AS message_id, arg_max(header, seq) AS header
    FROM decoded_messages
    WHERE topic = 'front_topic'
    GROUP BY task_id
)
SELECT * FROM task_registry ANTI JOIN requests USING (task_id)
UNION ALL
SELECT task_id, parent_task_id, 'NEW', NULL, retry_count, 'front_topic', r.message_id,
    coalesce(t.message, r.message), r.header, coalesce(sys_created, TIMESTAMP '2024-08-01'),
    CASE WHEN sys_created IS NOT NULL OR sent > 1 THEN TIMESTAMP '2024-08-01' END
FROM requests r LEFT JOIN task_registry t USING (task_id)
