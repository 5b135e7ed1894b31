-- uses: accepted_bars
SELECT i.* EXCLUDE (response_id, row_pos, run_id, task_id, wins),
    coalesce(s.sys_created, TIMESTAMP '2024-08-01') AS sys_created,
    CASE WHEN s.sys_created IS NOT NULL THEN TIMESTAMP '2024-08-01' END AS sys_updated
FROM accepted_bars i LEFT JOIN securities_hist s USING (tradedate, secid, boardid)
WHERE wins
UNION ALL
SELECT * FROM securities_hist ANTI JOIN accepted_bars USING (tradedate, secid, boardid)
