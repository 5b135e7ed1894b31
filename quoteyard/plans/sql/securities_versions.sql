-- uses: incoming_securities
WITH observations AS (
    SELECT * EXCLUDE (run_id, fetched_at), fetched_at AS valid_from
    FROM incoming_securities
    QUALIFY row_number() OVER (
        PARTITION BY secid, run_id ORDER BY response_id DESC, row_pos DESC
    ) = 1
    UNION ALL BY NAME
    SELECT * EXCLUDE (sys_created, sys_updated), coalesce(sys_updated, sys_created) AS valid_from
    FROM securities_dict
),
changes AS (
    SELECT *,
        json_array(
            shortname, regnumber, full_name, isin, is_traded, emitent_id, emitent_title,
            emitent_inn, emitent_okpo, sec_type, sec_group, primary_boardid, marketprice_boardid
        ) AS content
    FROM observations
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY secid ORDER BY response_id NULLS FIRST, row_pos)
)
SELECT secid, (row_number() OVER timeline)::INT AS version,
    * EXCLUDE (secid, response_id, row_pos, content), lead(valid_from) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY secid ORDER BY response_id NULLS FIRST, row_pos)
