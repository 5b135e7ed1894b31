-- uses: planned_pages
SELECT url, trade_date, page_start, page_limit,
    if(response_id IS NULL, 'no recording', coalesce(error_message, 'unreadable body')) AS failure
FROM planned_pages
WHERE block_rows IS NULL
