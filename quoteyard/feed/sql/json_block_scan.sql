-- uses: row_violations
WITH reasons AS (
    SELECT response_id, row_pos,
        string_agg(column_name || ':' || rule, ',' ORDER BY position) AS reject_reason
    FROM row_violations LEFT JOIN field_rules USING (block_name, column_name)
    GROUP BY response_id, row_pos
)
SELECT response_id, row_pos,
    cells[1] AS secid, cells[2] AS shortname, cells[3] AS regnumber, cells[4] AS full_name,
    cells[5] AS isin, try_cast(regexp_extract(cells[6], '^[+-]?\d+$') AS INT) AS is_traded,
    try_cast(regexp_extract(cells[7], '^[+-]?\d+$') AS BIGINT) AS emitent_id,
    cells[8] AS emitent_title, cells[9] AS emitent_inn, cells[10] AS emitent_okpo,
    cells[11] AS sec_type, cells[12] AS sec_group, cells[13] AS primary_boardid,
    cells[14] AS marketprice_boardid, reject_reason
FROM feed_rows LEFT JOIN reasons USING (response_id, row_pos)
WHERE block_name = 'securities'
