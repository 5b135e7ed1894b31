-- uses: primary_closes
SELECT c.secid, tradedate, close_price, count(dividend_value) AS payments,
    coalesce(sum(dividend_value), 0)::DECIMAL(29, 2) AS dividends,
    100 * dividends::DOUBLE / close_price::DOUBLE AS trailing_yield
FROM primary_closes c
LEFT JOIN security_dividends d
    ON d.secid = c.secid AND tradedate - dividend_record_date BETWEEN 0 AND 364
WHERE sec_group = 'stock_shares'
GROUP BY c.secid, tradedate, close_price
