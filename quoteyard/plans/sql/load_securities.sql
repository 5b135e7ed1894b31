-- uses: incoming_securities
SELECT i.* EXCLUDE (run_id, response_id, row_pos, fetched_at),
    coalesce(s.sys_created, TIMESTAMP '2024-08-01') AS sys_created,
    CASE WHEN s.secid IS NOT NULL THEN TIMESTAMP '2024-08-01' END AS sys_updated
FROM incoming_securities i LEFT JOIN securities_dict s ON s.secid = i.secid
QUALIFY row_number() OVER (PARTITION BY i.secid ORDER BY response_id DESC, row_pos DESC) = 1
UNION ALL
SELECT * FROM securities_dict ANTI JOIN incoming_securities USING (secid)
