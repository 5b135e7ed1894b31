SELECT * FROM securities_hist WHERE (numtrades = 0 AND tradedate < DATE '2024-06-01') IS NOT TRUE
