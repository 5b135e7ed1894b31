-- uses: daily_returns
WITH leaders AS (
    SELECT boardid, secid
    FROM securities_hist
    GROUP BY boardid, secid
    QUALIFY row_number() OVER (PARTITION BY boardid ORDER BY sum(trade_value) DESC, secid) <= 30
),
moves AS (SELECT * FROM daily_returns JOIN leaders USING (boardid, secid))
SELECT boardid, a.secid AS secid_a, b.secid AS secid_b, count(*) AS common_days,
    nullif(corr(a.log_return, b.log_return), 'NaN'::DOUBLE) AS correlation
FROM moves a JOIN moves b USING (boardid, tradedate)
WHERE a.secid < b.secid
GROUP BY ALL
HAVING count(*) >= 20
