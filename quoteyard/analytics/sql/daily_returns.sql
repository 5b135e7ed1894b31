SELECT secid, boardid, tradedate, lag(tradedate) OVER series AS previous_date, close_price,
    close_price::DOUBLE / lag(close_price::DOUBLE) OVER series - 1 AS simple_return,
    ln(close_price::DOUBLE / lag(close_price::DOUBLE) OVER series) AS log_return
FROM securities_hist
WHERE close_price > 0
WINDOW series AS (PARTITION BY secid, boardid ORDER BY tradedate)
QUALIFY previous_date IS NOT NULL
