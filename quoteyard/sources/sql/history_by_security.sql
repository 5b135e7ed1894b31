SELECT * EXCLUDE (sys_created, sys_updated)
FROM securities_hist h
WHERE EXISTS (
    SELECT 1 FROM security_dividends d
    WHERE d.secid = h.secid AND abs(h.tradedate - d.dividend_record_date) <= 10
)
