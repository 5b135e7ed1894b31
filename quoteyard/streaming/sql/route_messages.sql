-- uses: decoded_messages
SELECT DISTINCT seq, task_id, task_type,
    CASE
        WHEN task_type IN ('UploadSecuritiesDictionary', 'UploadDictionaries') THEN 'feed'
        WHEN task_type = 'SecuritiesHistorySub' THEN 'feed'
        WHEN task_type = 'SecuritiesHistory' THEN 'feed_hist'
        WHEN task_type = 'SecPrepare' THEN 'div_prepare'
        WHEN task_type = 'SecDiv' THEN 'div_page'
    END AS family,
    CASE
        WHEN task_id IS NULL THEN 'undecodable message'
        WHEN task_type = 'RetryTask' THEN 'No task settings["type"] found for RetryTask'
        WHEN family IS NULL THEN 'No task settings found for ' || task_type
    END AS error_message
FROM queue_messages LEFT JOIN decoded_messages USING (topic, seq)
WHERE topic = 'tasks_topic'
