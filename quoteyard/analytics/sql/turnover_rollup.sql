WITH places AS (
    SELECT entry_name AS boardid, engine, market
    FROM market_dictionaries
    WHERE block_name = 'boards' AND engine IS NOT NULL AND market IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry_name ORDER BY engine, market) = 1
)
SELECT date_trunc('month', tradedate)::DATE AS month_start, currencyid, depth,
    CASE WHEN depth >= 1 THEN coalesce(engine, 'unknown') END AS engine,
    CASE WHEN depth >= 2 THEN coalesce(market, 'unknown') END AS market,
    CASE WHEN depth >= 3 THEN boardid END AS boardid,
    count(*) AS bars, count(DISTINCT secid) AS securities, sum(trade_value) AS turnover
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM securities_hist) LEFT JOIN places USING (boardid)
GROUP BY ALL
