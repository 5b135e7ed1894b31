-- uses: probe_totals
-- The pages that the latest probe of each market day calls for, each with its latest answer.
WITH days AS (
    SELECT url, trade_date, last(total ORDER BY response_id) AS total,
        coalesce((
            SELECT arg_max(page_limit, response_id) FROM feed_responses
            WHERE block_name = 'history' AND page_limit > 0
                AND url = p.url AND trade_date = p.trade_date
        ), 100) AS page_limit
    FROM probe_totals p
    WHERE trade_date IS NOT NULL
    GROUP BY url, trade_date
)
SELECT url, trade_date, page_start, page_limit, response_id, block_rows, error_message
FROM (SELECT *, unnest(generate_series(0, total, page_limit)) AS page_start FROM days)
LEFT JOIN (SELECT * FROM read_responses WHERE block_name = 'history')
    USING (url, trade_date, page_start, page_limit)
QUALIFY row_number() OVER (PARTITION BY url, trade_date, page_start ORDER BY response_id DESC) = 1
