-- uses: probe_totals
SELECT response_id, task_id, url, trade_date, total,
    unnest(generate_series(0, total, 10)) AS page_start
FROM probe_totals
