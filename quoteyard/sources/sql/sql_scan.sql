SELECT s.secid, emitent_title, count(tradedate) AS bars, max(tradedate) AS last_tradedate
FROM securities_dict s
LEFT JOIN securities_hist h ON h.secid = s.secid AND tradedate >= DATE '2024-01-01'
WHERE is_traded = 1 AND contains(emitent_title, '''s')
GROUP BY ALL
