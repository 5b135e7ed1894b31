SELECT * EXCLUDE (sys_created, sys_updated)
FROM securities_hist
WHERE tradedate IN
    ('2023-12-29', '2024-02-28', '2024-02-29', '2024-03-01', '2024-03-03', '2024-06-28')
