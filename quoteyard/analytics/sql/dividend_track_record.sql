-- uses: nonqual_shares
WITH years AS (
    SELECT secid, year(dividend_record_date)::INT AS record_year, count(*) AS payments,
        sum(dividend_value)::DECIMAL(29, 2) AS dividends,
        record_year - row_number() OVER (PARTITION BY secid ORDER BY record_year) AS streak
    FROM security_dividends SEMI JOIN nonqual_shares USING (secid)
    WHERE dividend_value > 0
    GROUP BY secid, record_year
)
SELECT y.* EXCLUDE (streak), y.dividends::DOUBLE / p.dividends::DOUBLE - 1 AS growth,
    (row_number() OVER (PARTITION BY y.secid, y.streak ORDER BY y.record_year))::INT AS streak_years
FROM years y LEFT JOIN years p ON p.secid = y.secid AND p.record_year = y.record_year - 1
