SELECT *
FROM (
    SELECT tradedate, secid, boardid, unnest([
        CASE WHEN low_price > high_price THEN 'low_above_high' END,
        CASE WHEN open_price < low_price OR open_price > high_price
            OR close_price < low_price OR close_price > high_price THEN 'outside_range' END,
        CASE WHEN open_price <= 0 OR low_price <= 0 OR high_price <= 0 OR close_price <= 0
            THEN 'nonpositive_price' END,
        CASE WHEN numtrades < 0 OR trade_value < 0 OR volume < 0 THEN 'negative_amount' END,
        CASE WHEN numtrades > 0 AND close_price IS NULL THEN 'trades_without_close' END,
        CASE WHEN trade_value > 0 AND volume = 0 THEN 'value_without_volume' END
    ]) AS rule
    FROM securities_hist
)
WHERE rule IS NOT NULL
