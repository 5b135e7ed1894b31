-- uses: primary_closes
WITH events AS (
    SELECT secid, dividend_record_date, sum(dividend_value)::DECIMAL(29, 2) AS dividends
    FROM security_dividends
    WHERE dividend_value > 0
    GROUP BY ALL
),
gaps AS (
    SELECT e.*, b.tradedate AS base_date, b.close_price AS base_close, g.tradedate AS gap_date,
        b.close_price - g.close_price AS gap
    FROM events e
    ASOF JOIN primary_closes b ON b.secid = e.secid AND b.tradedate < e.dividend_record_date
    ASOF JOIN primary_closes g ON g.secid = e.secid AND g.tradedate >= e.dividend_record_date
)
SELECT gaps.*, min(tradedate) AS recovery_date,
    (min(tradedate) - gap_date)::INTEGER AS recovery_days
FROM gaps
LEFT JOIN primary_closes c
    ON c.secid = gaps.secid AND tradedate >= gap_date AND close_price >= base_close
WHERE dividend_record_date - base_date <= 14
GROUP BY gaps.secid, dividend_record_date, dividends, base_date, base_close, gap_date, gap
