-- uses: incoming_securities
SELECT * EXCLUDE (run_id, response_id, row_pos, fetched_at),
    TIMESTAMP '2024-08-01' AS sys_created, NULL::TIMESTAMP AS sys_updated
FROM incoming_securities
QUALIFY row_number() OVER (PARTITION BY secid ORDER BY response_id DESC, row_pos DESC) = 1
UNION ALL
SELECT * FROM securities_dict WHERE NOT EXISTS (SELECT 1 FROM kept_waves)
