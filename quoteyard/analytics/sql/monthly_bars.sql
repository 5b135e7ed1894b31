SELECT secid, boardid, date_trunc('month', tradedate)::DATE AS month_start,
    first(h.open_price ORDER BY tradedate) FILTER (h.open_price > 0) AS open_price,
    max(h.high_price) FILTER (h.high_price > 0) AS high_price,
    min(h.low_price) FILTER (h.low_price > 0) AS low_price,
    last(h.close_price ORDER BY tradedate) FILTER (h.close_price > 0) AS close_price,
    count(*) AS bars, count(*) FILTER (h.trade_value > 0) AS traded_days,
    sum(h.volume) AS volume, sum(h.trade_value) AS trade_value,
    (sum(h.trade_value) FILTER (h.trade_value > 0 AND h.volume > 0))::DOUBLE
        / (sum(h.volume) FILTER (h.trade_value > 0 AND h.volume > 0))::DOUBLE AS mean_price
FROM securities_hist h
GROUP BY ALL
