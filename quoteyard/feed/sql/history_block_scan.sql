-- uses: row_violations
SELECT response_id, row_pos, run_id, task_id,
    cells[1] AS boardid, try_cast(cells[2] AS DATE) AS tradedate, cells[3] AS shortname,
    cells[4] AS secid, n[5] AS numtrades, n[6] AS trade_value, n[7] AS open_price,
    n[8] AS low_price, n[9] AS high_price, n[10] AS legalcloseprice, n[11] AS waprice,
    n[12] AS close_price, n[13] AS volume, n[14] AS marketprice2, n[15] AS marketprice3,
    n[16] AS admittedquote, n[17] AS mp2valtrd, n[18] AS marketprice3tradesvalue,
    n[19] AS admittedvalue, n[20] AS waval, try_cast(cells[21] AS INT) AS tradingsession,
    cells[22] AS currencyid, n[23] AS trendclspr, try_cast(cells[24] AS DATE) AS trade_session_date
FROM (SELECT *, [try_cast(cell AS DECIMAL(38, 10)) FOR cell IN cells] AS n FROM feed_rows)
ANTI JOIN row_violations USING (response_id, row_pos)
WHERE block_name = 'history'
