-- uses: series_days
SELECT secid, boardid, min(tradedate) AS gap_start, max(tradedate) AS gap_end,
    count(*) AS missing_days
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY secid, boardid ORDER BY day_no) AS stretch
    FROM series_days ANTI JOIN securities_hist USING (secid, boardid, tradedate)
)
GROUP BY secid, boardid, stretch
