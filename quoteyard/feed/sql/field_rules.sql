-- The constraints on each position of a feed row.
SELECT block_name, unnest(fields, recursive := true), generate_subscripts(fields, 1) AS position,
    len(fields) AS width
FROM (
    SELECT unnest(blocks) AS block_name,
        fields::STRUCT(column_name VARCHAR, kind VARCHAR, required BOOLEAN, longest INT)[] AS fields
    FROM (VALUES
        (['securities'], [
            ('secid', 'text', true, 51), ('shortname', 'text', false, 189),
            ('regnumber', 'text', false, 189), ('full_name', 'text', false, 765),
            ('isin', 'text', false, 51), ('is_traded', 'int', false, NULL),
            ('emitent_id', 'bigint', false, NULL), ('emitent_title', 'text', false, 765),
            ('emitent_inn', 'text', false, 30), ('emitent_okpo', 'text', false, 24),
            ('sec_type', 'text', false, 93), ('sec_group', 'text', false, 93),
            ('primary_boardid', 'text', false, 12), ('marketprice_boardid', 'text', false, 12)
        ]),
        (['history'], [
            ('boardid', 'text', true, 12), ('tradedate', 'date', true, NULL),
            ('shortname', 'text', true, 189), ('secid', 'text', true, 51),
            ('numtrades', 'decimal', false, NULL), ('trade_value', 'decimal', true, NULL),
            ('open_price', 'decimal', false, NULL), ('low_price', 'decimal', false, NULL),
            ('high_price', 'decimal', false, NULL), ('legalcloseprice', 'decimal', false, NULL),
            ('waprice', 'decimal', false, NULL), ('close_price', 'decimal', false, NULL),
            ('volume', 'decimal', false, NULL), ('marketprice2', 'decimal', false, NULL),
            ('marketprice3', 'decimal', false, NULL), ('admittedquote', 'decimal', false, NULL),
            ('mp2valtrd', 'decimal', false, NULL),
            ('marketprice3tradesvalue', 'decimal', false, NULL),
            ('admittedvalue', 'decimal', false, NULL), ('waval', 'decimal', false, NULL),
            ('tradingsession', 'int', false, NULL), ('currencyid', 'text', false, 9),
            ('trendclspr', 'decimal', false, NULL), ('trade_session_date', 'date', false, NULL)
        ]),
        (['securitytypes', 'engines', 'markets'], [
            ('entry_id', 'bigint', true, NULL), ('entry_name', 'text', true, 100),
            ('title', 'text', false, 800)
        ]),
        (['securitygroups'], [
            ('entry_id', 'bigint', true, NULL), ('entry_name', 'text', true, 100),
            ('title', 'text', false, 800), ('is_hidden', 'int', false, NULL)
        ]),
        (['boards'], [
            ('entry_id', 'bigint', true, NULL), ('board_group_id', 'bigint', true, NULL),
            ('entry_name', 'text', false, 20), ('title', 'text', false, 500),
            ('is_traded', 'int', true, NULL)
        ])
    ) layouts (blocks, fields)
)
