-- uses: read_responses
WITH answers AS (
    SELECT run_id, page_start, len(block_rows) AS row_count,
        if(block_rows IS NULL, coalesce(error_message, 'unreadable body'), NULL) AS failure
    FROM read_responses
    WHERE block_name = 'securities'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, page_start)
),
crawls AS (
    SELECT run_id, min(page_start) AS origin, count(*) AS recorded,
        first(page_limit ORDER BY page_start, response_id) AS page_limit
    FROM feed_responses
    WHERE block_name = 'securities'
    GROUP BY run_id
),
asked AS (
    SELECT run_id, origin + page * page_limit AS page_start, (page // 2)::INTEGER AS wave
    FROM (SELECT *, unnest(range(recorded + 2)) AS page FROM crawls WHERE page_limit > 0)
),
answered AS (
    SELECT asked.*, row_count, if(answers.run_id IS NULL, 'no recording', failure) AS error_message,
        min(wave) FILTER (coalesce(row_count, 0) = 0) OVER (PARTITION BY asked.run_id) AS last_wave
    FROM asked LEFT JOIN answers USING (run_id, page_start)
)
SELECT * EXCLUDE (last_wave), count(error_message) OVER (PARTITION BY run_id, wave) = 0 AS kept
FROM answered
WHERE wave <= last_wave
