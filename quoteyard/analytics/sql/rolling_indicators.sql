-- uses: daily_returns
SELECT secid, boardid, tradedate,
    CASE WHEN count(*) OVER recent = 20 THEN avg(h.close_price::DOUBLE) OVER recent END AS mean_20,
    list_reduce(
        list(h.close_price::DOUBLE) OVER series, lambda ema, price: (2 * price + 19 * ema) / 21
    ) AS ema_20,
    CASE WHEN count(log_return) OVER recent = 20
        THEN stddev_samp(log_return) OVER recent * sqrt(252) END AS volatility_20
FROM securities_hist h LEFT JOIN daily_returns USING (secid, boardid, tradedate)
WHERE h.close_price > 0
WINDOW series AS (PARTITION BY secid, boardid ORDER BY tradedate),
    recent AS (PARTITION BY secid, boardid ORDER BY tradedate ROWS 19 PRECEDING)
