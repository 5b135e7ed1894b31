-- uses: expand_date_range
SELECT * EXCLUDE (sys_created, sys_updated)
FROM securities_hist
WHERE tradedate IN (SELECT trade_date FROM expand_date_range)
