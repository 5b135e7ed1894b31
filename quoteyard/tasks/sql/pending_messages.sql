SELECT topic, consumer_group, seq,
    (row_number() OVER (PARTITION BY topic, consumer_group ORDER BY seq))::INT AS place,
    last(consumer ORDER BY delivered_at, consumer) AS consumer,
    floor(date_diff('microsecond', max(delivered_at), TIMESTAMP '2024-08-01') / 1000)::BIGINT
        AS idle_ms,
    count(*) AS delivery_count
FROM (SELECT DISTINCT * FROM queue_deliveries)
GROUP BY topic, consumer_group, seq
HAVING NOT bool_or(acked)
QUALIFY place <= 10
