-- uses: decoded_messages
SELECT seq AS source_seq, 'tasks_topic' AS topic, header, message
FROM decoded_messages m
WHERE m.topic = 'front_topic'
