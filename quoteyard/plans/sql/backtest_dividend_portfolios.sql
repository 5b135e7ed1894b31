-- uses: trailing_dividend_yield, total_return_index
WITH periods AS (
    SELECT start_date, lead(start_date) OVER (ORDER BY start_date) AS end_date
    FROM (
        SELECT max(tradedate) AS start_date FROM securities_hist
        GROUP BY date_trunc('month', tradedate)
    )
    QUALIFY end_date IS NOT NULL
),
held AS (
    SELECT start_date, end_date, secid,
        if(dividends > 0, 1 + 5 * (row_number() OVER by_yield - 1) // count(*) OVER alike, 0)
            AS portfolio
    FROM trailing_dividend_yield JOIN periods ON tradedate = start_date
    WINDOW alike AS (PARTITION BY start_date, dividends > 0),
        by_yield AS (
            PARTITION BY start_date, dividends > 0 ORDER BY round(trailing_yield, 8) DESC, secid
        )
),
grown AS (
    SELECT start_date, end_date, portfolio,
        arg_max(total_index, tradedate) / arg_min(total_index, tradedate) AS growth
    FROM held JOIN total_return_index USING (secid)
    WHERE tradedate BETWEEN start_date AND end_date
    GROUP BY start_date, end_date, portfolio, secid
)
SELECT *, 100 * product(growth) OVER (PARTITION BY portfolio ORDER BY start_date) AS index_value
FROM (
    SELECT start_date, end_date, portfolio::INTEGER AS portfolio, count(*) AS holdings,
        avg(growth) AS growth
    FROM grown
    GROUP BY ALL
)
