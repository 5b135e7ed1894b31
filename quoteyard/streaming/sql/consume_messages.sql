-- uses: decoded_messages
SELECT DISTINCT topic, seq, q.message_id, task_id IS NOT NULL AS decodable,
    task_id, task_type, parent_task_id, master_task_id,
    list_sort(list_distinct(json_keys(body))) AS body_keys
FROM queue_messages q LEFT JOIN decoded_messages USING (topic, seq)
