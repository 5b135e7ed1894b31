-- uses: read_responses
SELECT block_name, date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS responses, count(*) - count(block_rows) AS failures,
    count(*) FILTER (len(block_rows) = 0) AS empty_pages,
    coalesce(sum(len(block_rows)), 0)::BIGINT AS row_count
FROM read_responses
GROUP BY ALL
