-- uses: feed_rows, field_rules
SELECT DISTINCT block_name, response_id, row_pos,
    CASE WHEN rule = 'width' THEN '*' ELSE column_name END AS column_name, rule
FROM (
    SELECT block_name, response_id, row_pos, column_name, cells[position] AS cell,
        CASE
            WHEN len(cells) IS DISTINCT FROM width THEN 'width'
            WHEN cell IS NULL THEN CASE WHEN required THEN 'not_null' END
            WHEN length(cell) > longest THEN 'length'
            WHEN kind IN ('int', 'bigint') AND NOT regexp_full_match(cell, '[+-]?\d+') THEN 'type'
            WHEN kind = 'int' AND try_cast(cell AS INT) IS NULL THEN 'type'
            WHEN kind = 'bigint' AND try_cast(cell AS BIGINT) IS NULL THEN 'type'
            WHEN kind = 'decimal' AND try_cast(cell AS DECIMAL(38, 10)) IS NULL THEN 'type'
            WHEN kind = 'date' AND try_cast(cell AS DATE)::VARCHAR IS DISTINCT FROM cell THEN 'type'
        END AS rule
    FROM feed_rows JOIN field_rules USING (block_name)
)
WHERE rule IS NOT NULL
