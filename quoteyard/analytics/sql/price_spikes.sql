SELECT secid, boardid, tradedate, close_price, twice_median::DOUBLE / 2 AS neighbour_median,
    close_price::DOUBLE / neighbour_median AS ratio
FROM (
    SELECT *, near[(len(near) + 1) // 2] + near[len(near) // 2 + 1] AS twice_median
    FROM (
        SELECT *, list_sort(list(close_price) OVER (
            PARTITION BY secid, boardid ORDER BY tradedate
            ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
        )) AS near
        FROM securities_hist
        WHERE close_price > 0
    )
)
WHERE len(near) >= 4 AND (2 * close_price > 3 * twice_median OR 6 * close_price < twice_median)
