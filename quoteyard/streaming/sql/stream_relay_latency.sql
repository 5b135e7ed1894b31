-- uses: decoded_messages
SELECT m.seq, m.task_id, m.published_at, min(r.published_at) AS relayed_at,
    date_diff('microsecond', m.published_at, relayed_at) // 1000 AS latency_ms,
    relayed_at IS NOT NULL AS on_time
FROM decoded_messages m
LEFT JOIN decoded_messages r
    ON r.topic = 'tasks_topic' AND r.task_id = m.task_id
    AND r.published_at BETWEEN m.published_at AND m.published_at + INTERVAL 10 MINUTE
WHERE m.topic = 'front_topic'
GROUP BY m.seq, m.task_id, m.published_at
