WITH steps AS (
    SELECT *, delivered_at > lag(delivered_at) OVER timeline + INTERVAL 5 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM queue_deliveries)
    WINDOW timeline AS (PARTITION BY topic, consumer_group, consumer ORDER BY delivered_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY topic, consumer_group, consumer ORDER BY delivered_at
    ) AS session_no
    FROM steps
)
SELECT topic, consumer_group, consumer, min(delivered_at) AS session_start,
    max(delivered_at) AS session_end, count(*) AS deliveries, count(*) FILTER (NOT acked) AS unacked
FROM numbered
GROUP BY topic, consumer_group, consumer, session_no
