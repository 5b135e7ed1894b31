-- uses: validate_requests
SELECT seq, task_id, engine, market,
    unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS trade_date
FROM validate_requests
WHERE task_type = 'SecuritiesHistory' AND error_message IS NULL
