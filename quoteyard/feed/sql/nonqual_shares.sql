SELECT *
FROM securities_dict
WHERE is_traded = 1 AND sec_group = 'stock_shares' AND primary_boardid = 'TQBR'
