-- uses: validate_requests
SELECT secid, max(seq) AS seq, arg_max(task_id, seq) AS task_id, 'SecDiv' AS task_type,
    count(*) AS requests
FROM validate_requests r JOIN securities_dict USING (is_traded, sec_group, primary_boardid)
WHERE r.task_type = 'SecPrepare' AND error_message IS NULL
GROUP BY secid
