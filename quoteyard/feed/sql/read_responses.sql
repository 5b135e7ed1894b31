-- Each response once, with the rows of its block, which are null if it failed.
-- Numbers are quoted first, so that they keep every digit.
SELECT *, CASE WHEN json_type(block, '$.data') = 'ARRAY' THEN block -> '$.data[*]' END AS block_rows
FROM (
    SELECT *,
        CASE WHEN error_message IS NULL AND json_valid(body) THEN json_extract(
            regexp_replace(body, '"((?:[^"\\]|\\.)*)"|(-?\d[\d.eE+-]*)', '"\1\2"', 'g'),
            '/' || block_name
        ) END AS block
    FROM (SELECT DISTINCT * FROM feed_responses)
)
