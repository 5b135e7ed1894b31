-- uses: accepted_bars
WITH both_sides AS (
    SELECT 'new' AS side, * FROM accepted_bars WHERE wins
    UNION ALL BY NAME
    SELECT 'old' AS side, * FROM securities_hist
)
SELECT tradedate, secid, boardid, column_name,
    max(figure) FILTER (side = 'old') AS old_value,
    max(figure) FILTER (side = 'new') AS new_value,
    max(response_id) AS response_id
FROM both_sides UNPIVOT INCLUDE NULLS (figure FOR column_name IN (
    numtrades, trade_value, open_price, low_price, high_price, legalcloseprice, waprice,
    close_price, volume, marketprice2, marketprice3, admittedquote, mp2valtrd,
    marketprice3tradesvalue, admittedvalue, waval, trendclspr
))
GROUP BY tradedate, secid, boardid, column_name
HAVING count(*) = 2 AND old_value IS DISTINCT FROM new_value
