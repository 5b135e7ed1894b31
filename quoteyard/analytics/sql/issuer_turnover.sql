SELECT *,
    turnover::DOUBLE / nullif(sum(turnover) OVER (PARTITION BY month_start, currencyid), 0)::DOUBLE
        AS market_share
FROM (
    SELECT date_trunc('month', tradedate)::DATE AS month_start, currencyid, emitent_id,
        count(DISTINCT secid) AS securities, count(*) AS bars, sum(trade_value) AS turnover
    FROM securities_hist LEFT JOIN securities_dict USING (secid)
    GROUP BY ALL
)
