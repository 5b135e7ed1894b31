-- Each decodable message once, with the fields of its header.
SELECT * EXCLUDE (head), head ->> 'id' AS task_id, head ->> 'type' AS task_type,
    head ->> 'parent_task_id' AS parent_task_id, head ->> 'master_task_id' AS master_task_id
FROM (
    SELECT DISTINCT *, try_cast(header AS JSON) AS head, try_cast(message AS JSON) AS body
    FROM queue_messages
)
WHERE json_type(head) = 'OBJECT' AND json_type(body) = 'OBJECT'
    AND task_id IS NOT NULL AND task_type IS NOT NULL
