-- uses: primary_closes
WITH steps AS (
    SELECT *, lag(tradedate) OVER earlier AS previous_date,
        lag(close_price, 1, close_price) OVER earlier AS previous_close
    FROM primary_closes
    WINDOW earlier AS (PARTITION BY secid ORDER BY tradedate)
),
paid AS (
    SELECT *, (
        SELECT coalesce(sum(dividend_value), 0)::DECIMAL(29, 2) FROM security_dividends
        WHERE secid = s.secid AND dividend_value > 0
            AND dividend_record_date > previous_date AND dividend_record_date <= tradedate
    ) AS dividends
    FROM steps s
)
SELECT secid, tradedate, close_price, dividends,
    100 * close_price::DOUBLE / first(close_price::DOUBLE) OVER so_far AS price_index,
    100 * product((close_price + dividends)::DOUBLE / previous_close::DOUBLE) OVER so_far
        AS total_index
FROM paid
WINDOW so_far AS (PARTITION BY secid ORDER BY tradedate)
