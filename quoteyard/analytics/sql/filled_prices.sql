-- uses: series_days
SELECT d.secid, d.boardid, d.tradedate, p.close_price, p.tradedate AS price_date,
    h.secid IS NOT NULL AS has_bar
FROM series_days d
ASOF LEFT JOIN (SELECT * FROM securities_hist WHERE close_price > 0) p
    ON p.secid = d.secid AND p.boardid = d.boardid AND p.tradedate <= d.tradedate
LEFT JOIN securities_hist h
    ON h.secid = d.secid AND h.boardid = d.boardid AND h.tradedate = d.tradedate
