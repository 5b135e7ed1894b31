SELECT topic, count(DISTINCT seq) AS messages,
    min(seq) AS first_seq, first(message_id ORDER BY seq) AS first_message_id,
    first(header ORDER BY seq) AS first_header, first(message ORDER BY seq) AS first_message,
    max(seq) AS last_seq, last(message_id ORDER BY seq) AS last_message_id,
    last(header ORDER BY seq) AS last_header, last(message ORDER BY seq) AS last_message
FROM queue_messages
GROUP BY topic
