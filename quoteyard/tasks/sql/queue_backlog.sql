WITH fates AS (
    SELECT topic, consumer_group, published_at,
        CASE WHEN count(delivered_at) > 0 THEN greatest(min(delivered_at), published_at) END
            AS taken_at
    FROM (SELECT DISTINCT topic, consumer_group FROM queue_deliveries)
    JOIN queue_messages USING (topic)
    LEFT JOIN queue_deliveries USING (topic, consumer_group, seq)
    GROUP BY topic, consumer_group, seq, published_at
),
moves AS (
    SELECT topic, consumer_group, date_trunc('hour', published_at) AS hour_start, 1 AS step
    FROM fates
    UNION ALL
    SELECT topic, consumer_group, date_trunc('hour', taken_at), -1 FROM fates WHERE taken_at NOTNULL
)
SELECT topic, consumer_group, hour_start,
    count(*) FILTER (step = 1) AS published, count(*) FILTER (step = -1) AS taken,
    (sum(sum(step)) OVER (PARTITION BY topic, consumer_group ORDER BY hour_start))::BIGINT
        AS backlog
FROM moves
GROUP BY topic, consumer_group, hour_start
