-- uses: read_responses
SELECT *,
    CASE WHEN regexp_full_match(stated, '[+-]?\d+') AND try_cast(stated AS INT) >= 0
        THEN try_cast(stated AS BIGINT) END AS total
FROM (SELECT *, block_rows[1] ->> 1 AS stated FROM read_responses)
WHERE block_name = 'history.cursor'
