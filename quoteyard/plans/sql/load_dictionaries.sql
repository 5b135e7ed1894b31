-- uses: field_rules
WITH answers AS (
    SELECT *,
        list_position(
            ['securitytypes', 'securitygroups', 'engines', 'markets', 'boards'], block_name
        ) AS step,
        try_cast(body AS JSON) -> block_name -> 'data' AS data,
        error_message IS NOT NULL OR json_type(data) IS DISTINCT FROM 'ARRAY' AS failed
    FROM dictionary_responses
    WHERE step IS NOT NULL
    QUALIFY NOT bool_or(failed) OVER (PARTITION BY run_id ORDER BY step)
),
elements AS (
    SELECT run_id, response_id, block_name, engine, market,
        generate_subscripts(data -> '$[*]', 1) AS row_pos,
        unnest(data -> '$[*]') ->> '$[*]' AS cells
    FROM answers
),
entries AS (
    SELECT run_id, response_id, row_pos, block_name,
        CASE WHEN block_name IN ('markets', 'boards') THEN engine END AS engine,
        CASE WHEN block_name = 'boards' THEN market END AS market,
        try_cast(cells[1] AS BIGINT) AS entry_id,
        cells[if(block_name = 'boards', 3, 2)] AS entry_name,
        cells[if(block_name = 'boards', 4, 3)] AS title,
        CASE WHEN block_name = 'securitygroups' THEN try_cast(cells[4] AS INT) END AS is_hidden,
        CASE WHEN block_name = 'boards' THEN try_cast(cells[2] AS BIGINT) END AS board_group_id,
        try_cast(cells[5] AS INT) AS is_traded
    FROM elements e
    WHERE NOT EXISTS (
        SELECT 1 FROM field_rules f
        WHERE f.block_name = e.block_name AND (
            len(cells) IS DISTINCT FROM width
            OR required AND cells[position] IS NULL
            OR length(cells[position]) > longest
            OR kind <> 'text' AND NOT regexp_full_match(cells[position], '[+-]?\d+')
            OR kind = 'int' AND cells[position] NOTNULL AND try_cast(cells[position] AS INT) ISNULL
        )
    )
),
markets AS (
    SELECT m.* FROM entries m
    SEMI JOIN entries e
        ON e.block_name = 'engines' AND e.run_id = m.run_id AND e.entry_name = m.engine
    WHERE m.block_name = 'markets'
),
incoming AS (
    SELECT * EXCLUDE (run_id, response_id, row_pos)
    FROM (
        SELECT * FROM entries WHERE block_name NOT IN ('markets', 'boards')
        UNION ALL
        SELECT * FROM markets
        UNION ALL
        SELECT b.* FROM entries b
        SEMI JOIN markets m
            ON m.run_id = b.run_id AND m.engine = b.engine AND m.entry_name = b.market
    )
    QUALIFY row_number() OVER (
        PARTITION BY block_name, engine, market, entry_id ORDER BY response_id DESC, row_pos DESC
    ) = 1
)
SELECT * EXCLUDE (sys_created, sys_updated),
    coalesce(max(sys_created) OVER same_key, TIMESTAMP '2024-08-01') AS sys_created,
    if(count(*) OVER same_key = 2, TIMESTAMP '2024-08-01', sys_updated) AS sys_updated
FROM (SELECT * FROM market_dictionaries UNION ALL BY NAME SELECT * FROM incoming) candidates
WINDOW same_key AS (PARTITION BY block_name, engine, market, entry_id)
QUALIFY candidates.sys_created IS NULL OR count(*) OVER same_key = 1
