SELECT *,
    (SELECT count(DISTINCT seq) FROM queue_messages
        WHERE topic = g.topic AND seq > last_delivered_seq) AS lag
FROM (
    SELECT topic, consumer_group, count(DISTINCT consumer) AS consumers,
        count(DISTINCT seq) AS entries_read,
        count(DISTINCT seq) - count(DISTINCT seq) FILTER (acked) AS pending,
        max(seq) AS last_delivered_seq
    FROM queue_deliveries
    GROUP BY topic, consumer_group
) g
