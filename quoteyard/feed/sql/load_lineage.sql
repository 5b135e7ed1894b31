-- uses: accepted_bars, decoded_messages
WITH fates AS (
    SELECT run_id,
        CASE WHEN NOT wins THEN 'superseded' WHEN h.sys_created IS NULL THEN 'inserted'
            ELSE 'updated' END AS fate
    FROM accepted_bars LEFT JOIN securities_hist h USING (tradedate, secid, boardid)
)
SELECT run_id,
    (SELECT arg_min(published_at, seq) FROM decoded_messages
        WHERE topic = 'front_topic' AND task_id = r.run_id) AS requested_at,
    (SELECT count(*) FROM fetch_outcome WHERE run_id = r.run_id) AS batches,
    (SELECT count(*) FROM fetch_outcome WHERE run_id = r.run_id AND NOT success) AS failed_batches,
    (SELECT count(*) FROM fates WHERE run_id = r.run_id) AS accepted_rows,
    (SELECT count(*) FROM fates WHERE run_id = r.run_id AND fate = 'inserted') AS inserted,
    (SELECT count(*) FROM fates WHERE run_id = r.run_id AND fate = 'updated') AS updated,
    (SELECT count(*) FROM fates WHERE run_id = r.run_id AND fate = 'superseded') AS superseded
FROM (
    SELECT DISTINCT run_id FROM feed_responses WHERE block_name IN ('history', 'history.cursor')
) r
