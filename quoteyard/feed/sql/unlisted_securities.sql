-- uses: incoming_securities
SELECT secid, shortname, is_traded,
    (SELECT count(*) FROM securities_hist WHERE secid = s.secid) AS bars,
    (SELECT max(tradedate) FROM securities_hist WHERE secid = s.secid) AS last_tradedate,
    (SELECT count(*) FROM security_dividends WHERE secid = s.secid) AS payments
FROM securities_dict s ANTI JOIN incoming_securities USING (secid)
