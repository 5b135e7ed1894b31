WITH links (link, target, missing_value) AS (
    SELECT 'securities_hist.secid', 'secids', secid FROM securities_hist
    UNION ALL SELECT 'security_dividends.secid', 'secids', secid FROM security_dividends
    UNION ALL SELECT 'page_archive.secid', 'secids', secid FROM page_archive
    UNION ALL SELECT 'securities_hist.boardid', 'boards', boardid FROM securities_hist
    UNION ALL SELECT 'securities_dict.primary_boardid', 'boards', primary_boardid
        FROM securities_dict
    UNION ALL SELECT 'securities_dict.sec_group', 'securitygroups', sec_group FROM securities_dict
    UNION ALL SELECT 'securities_dict.sec_type', 'securitytypes', sec_type FROM securities_dict
),
known (target, missing_value) AS (
    SELECT 'secids', secid FROM securities_dict
    UNION SELECT block_name, entry_name FROM market_dictionaries
)
SELECT link, missing_value, count(*) AS row_count
FROM links ANTI JOIN known USING (target, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
