WITH RECURSIVE links AS (
    SELECT a.secid AS one, b.secid AS other
    FROM securities_dict a JOIN securities_dict b ON a.isin = b.isin AND a.isin <> ''
    UNION
    SELECT a.secid, b.secid
    FROM securities_dict a JOIN securities_dict b ON a.regnumber = b.regnumber AND a.regnumber <> ''
),
reach (secid, member) AS (
    SELECT secid, secid FROM securities_dict
    UNION
    SELECT secid, other FROM reach JOIN links ON one = member
)
SELECT r.secid, min(member) AS group_secid, count(*) AS group_size,
    count(*) FILTER (is_traded = 1) AS traded_members
FROM reach r JOIN securities_dict s ON s.secid = member
GROUP BY r.secid
