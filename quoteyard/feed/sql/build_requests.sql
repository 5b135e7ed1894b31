-- uses: nonqual_shares, expand_date_range
WITH feeds (kind, path, query_string) AS (
    VALUES ('securitytypes', 'securitytypes', ''), ('securitygroups', 'securitygroups', ''),
        ('engines', 'engines', ''), ('securities', 'securities', 'limit=100&start=0')
    UNION
    SELECT 'markets', 'engines/' || entry_name || '/markets', ''
    FROM market_dictionaries WHERE block_name = 'engines'
    UNION
    SELECT 'boards', 'engines/' || engine || '/markets/' || entry_name || '/boards', ''
    FROM market_dictionaries WHERE block_name = 'markets'
    UNION
    SELECT 'history_probe', 'history/engines/' || engine || '/markets/' || market || '/securities',
        'date=' || trade_date || '&limit=1'
    FROM expand_date_range
    UNION
    SELECT 'security_history', 'history/engines/stock/markets/shares/securities/' || secid,
        'end_date=2024-08-01&start_date=2024-01-01'
    FROM nonqual_shares
)
SELECT kind, 'https://feed.example/' || path || '.json' AS url, query_string
FROM feeds WHERE path IS NOT NULL
UNION
SELECT 'dividend_page', 'https://quotes.example/quote/' || lower(secid) || '/dividends/', ''
FROM nonqual_shares
