-- uses: daily_returns
SELECT secid, boardid, count(*) AS observations,
    CASE WHEN max(x) - min(x) >= 1e-12 THEN regr_intercept(y, x) END AS alpha,
    CASE WHEN max(x) - min(x) >= 1e-12 THEN regr_slope(y, x) END AS beta,
    CASE WHEN least(max(x) - min(x), max(y) - min(y)) >= 1e-12 THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT secid, boardid, log_return AS y, median(log_return) OVER (PARTITION BY tradedate) AS x
    FROM daily_returns
)
GROUP BY secid, boardid
HAVING count(*) >= 20
