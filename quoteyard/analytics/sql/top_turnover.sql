SELECT boardid, tradedate,
    (row_number() OVER (board_day ORDER BY trade_value DESC, secid))::INT AS place, secid,
    trade_value, trade_value::DOUBLE / (sum(trade_value) OVER board_day)::DOUBLE AS board_share
FROM securities_hist
WHERE trade_value > 0
WINDOW board_day AS (PARTITION BY boardid, tradedate)
QUALIFY place <= 5
