-- Every trading day between the first and the last bar of each series.
SELECT secid, boardid, tradedate, day_no
FROM (
    SELECT secid, boardid, min(tradedate) AS first_day, max(tradedate) AS last_day
    FROM securities_hist GROUP BY secid, boardid
)
JOIN (
    SELECT tradedate, row_number() OVER (ORDER BY tradedate) AS day_no
    FROM securities_hist GROUP BY tradedate
) ON tradedate BETWEEN first_day AND last_day
