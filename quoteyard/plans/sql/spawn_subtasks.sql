-- uses: expand_date_range, fan_out_securities, fetch_outcome
WITH children (parent_task_id, master_task_id, task_type, item) AS (
    SELECT task_id, task_id, 'SecuritiesHistorySub', engine || '/' || market || '/' || trade_date
    FROM expand_date_range
    UNION
    SELECT task_id, task_id, 'SecDiv', secid FROM fan_out_securities
    UNION
    SELECT task_id, run_id, 'UploadSecuritiesDictionary', next_start::VARCHAR
    FROM fetch_outcome
    SEMI JOIN (SELECT * FROM feed_responses WHERE block_name = 'securities') USING (run_id, task_id)
    WHERE success AND NOT end_flag
)
SELECT
    regexp_replace(
        sha256(json_array(parent_task_id, master_task_id, task_type, item, '')::VARCHAR),
        '(.{8})(.{4})(.{4})(.{4})(.{12}).*', '\1-\2-\3-\4-\5'
    ) AS task_id,
    *, 'NEW' AS status
FROM children
