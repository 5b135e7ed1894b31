-- uses: read_responses, field_rules
WITH expected AS (
    SELECT block_name,
        list(
            regexp_replace(column_name, '^(full|sec|trade)_(name|type|group|value)$|_price$', '\2')
            ORDER BY position
        ) AS expected_names
    FROM field_rules
    WHERE block_name IN ('securities', 'history')
    GROUP BY block_name
),
layouts AS (
    SELECT *, coalesce(lower(array_to_string(block ->> '$.columns[*]', ',')), '') AS layout
    FROM read_responses
    WHERE block_rows IS NOT NULL
)
SELECT block_name, layout,
    CASE
        WHEN layout = '' THEN 'unnamed'
        WHEN string_split(layout, ',') = expected_names THEN 'expected'
        WHEN list_sort(string_split(layout, ',')) = list_sort(expected_names) THEN 'reordered'
        ELSE 'different'
    END AS verdict,
    count(*) AS responses, sum(len(block_rows))::BIGINT AS row_count,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM layouts JOIN expected USING (block_name)
GROUP BY ALL
