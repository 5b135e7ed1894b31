-- uses: decoded_messages
SELECT seq, task_id, task_type, published_at, min(delivered_at) AS delivered_at
FROM decoded_messages m JOIN queue_deliveries USING (topic, seq)
WHERE topic = 'front_topic' AND consumer_group = 'worker_1' AND acked AND NOT EXISTS (
    SELECT 1 FROM decoded_messages r
    WHERE r.topic = 'tasks_topic' AND r.task_id = m.task_id AND r.published_at >= m.published_at
)
GROUP BY ALL
