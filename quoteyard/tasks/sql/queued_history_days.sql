-- uses: decoded_messages
SELECT *, body ->> '$.feed_call.url' AS url,
    body ->> '$.feed_call.query_params.date' AS request_date
FROM decoded_messages
WHERE topic = 'tasks_topic' AND task_type = 'SecuritiesHistorySub'
