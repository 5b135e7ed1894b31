-- uses: decoded_messages
WITH declared (task_type, place, name, kind, fallback) AS (
    VALUES
        ('UploadSecuritiesDictionary', 1, 'start', 'int', '0'),
        ('UploadSecuritiesDictionary', 2, 'truncate', 'flag', 'false'),
        ('UploadDictionaries', 1, 'truncate', 'flag', 'false'),
        ('RetryTask', 1, 'task_id', 'text', NULL),
        ('SecuritiesHistory', 1, 'engine', 'text', 'stock'),
        ('SecuritiesHistory', 2, 'market', 'text', 'shares'),
        ('SecuritiesHistory', 3, 'start_date', 'date', '2024-01-01'),
        ('SecuritiesHistory', 4, 'end_date', 'date', '2024-08-01'),
        ('SecPrepare', 1, 'truncate', 'flag', 'false'),
        ('SecPrepare', 2, 'is_traded', 'int', '1'),
        ('SecPrepare', 3, 'group', 'text', 'stock_shares'),
        ('SecPrepare', 4, 'primary_boardid', 'text', 'TQBR')
),
checked AS (
    SELECT seq, task_id, task_type, place, name,
        if(list_contains(json_keys(body), name), body ->> name, fallback) AS given,
        CASE WHEN CASE kind
            WHEN 'int' THEN regexp_full_match(given, '[+-]?\d+') AND try_cast(given AS INT) NOTNULL
            WHEN 'date' THEN try_cast(given AS DATE)::VARCHAR = given
            WHEN 'flag' THEN regexp_full_match(lower(given), 'true|false|t|f|yes|no|y|n|on|off|1|0')
            ELSE true
        END THEN given END AS valid
    FROM decoded_messages LEFT JOIN declared USING (task_type)
    WHERE topic = 'front_topic'
)
SELECT seq, task_id, task_type,
    (max(valid) FILTER (name = 'start'))::INT AS page_start,
    max(valid) FILTER (name = 'truncate') = 'true' AS do_truncate,
    max(valid) FILTER (name = 'task_id') AS retry_task_id,
    max(valid) FILTER (name = 'engine') AS engine,
    max(valid) FILTER (name = 'market') AS market,
    (max(valid) FILTER (name = 'start_date'))::DATE AS start_date,
    (max(valid) FILTER (name = 'end_date'))::DATE AS end_date,
    (max(valid) FILTER (name = 'is_traded'))::INT AS is_traded,
    max(valid) FILTER (name = 'group') AS sec_group,
    max(valid) FILTER (name = 'primary_boardid') AS primary_boardid,
    first(coalesce('invalid ' || name, 'unknown type') ORDER BY place) FILTER (valid IS NULL)
        AS error_message
FROM checked
GROUP BY seq, task_id, task_type
