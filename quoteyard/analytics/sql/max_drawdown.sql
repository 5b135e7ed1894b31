WITH bars AS (
    SELECT secid, boardid, tradedate, close_price,
        max(close_price) OVER (PARTITION BY secid, boardid ORDER BY tradedate) AS peak
    FROM securities_hist
    WHERE close_price > 0
),
troughs AS (
    SELECT *, 1 - close_price::DOUBLE / peak::DOUBLE AS fall
    FROM bars
    QUALIFY row_number() OVER (
        PARTITION BY secid, boardid ORDER BY round(fall, 13) DESC, tradedate
    ) = 1
)
SELECT secid, boardid, fall AS max_drawdown,
    min(b.tradedate) FILTER (fall > 0 AND b.close_price = t.peak) AS peak_date,
    min(t.tradedate) FILTER (fall > 0) AS trough_date,
    min(b.tradedate) FILTER (fall > 0 AND b.tradedate > t.tradedate AND b.close_price >= t.peak)
        AS recovery_date
FROM troughs t JOIN bars b USING (secid, boardid)
GROUP BY secid, boardid, fall
