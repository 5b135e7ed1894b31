-- uses: primary_closes
SELECT secid, shortname, primary_boardid, tradedate, close_price, currencyid,
    ((SELECT max(tradedate) FROM securities_hist) - tradedate)::INT AS age_days
FROM securities_dict LEFT JOIN primary_closes USING (secid)
WHERE is_traded = 1
QUALIFY row_number() OVER (PARTITION BY secid ORDER BY tradedate DESC) = 1
