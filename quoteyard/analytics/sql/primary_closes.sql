-- The priced bars of each security on its primary board.
SELECT h.secid, tradedate, close_price, currencyid, sec_group
FROM securities_hist h JOIN securities_dict s ON s.secid = h.secid AND s.primary_boardid = h.boardid
WHERE close_price > 0
