-- uses: primary_closes
SELECT d.secid, dividend_record_date, dividend_value, rate, tradedate AS price_date, close_price,
    100 * dividend_value::DOUBLE / close_price::DOUBLE AS computed_rate
FROM security_dividends d
LEFT JOIN primary_closes c
    ON c.secid = d.secid AND dividend_record_date - tradedate BETWEEN 1 AND 14
QUALIFY row_number() OVER (
    PARTITION BY d.secid, dividend_record_date, dividend_value ORDER BY tradedate DESC
) = 1
