WITH lot AS (
    SELECT lot_no,
           upper(trim(trim(street_number) || ' ' || trim(street_directional) || ' ' || trim(street_name))) AS addr_key
    FROM lots
)
SELECT l.addr_key, count(*) AS n_lots,
       (SELECT count(*) FROM accounts a JOIN lot x ON x.lot_no = a.lot_no WHERE x.addr_key = l.addr_key) AS n_accounts,
       (SELECT count(*) FROM accounts a JOIN lot x ON x.lot_no = a.lot_no
        WHERE x.addr_key = l.addr_key AND upper(rtrim(a.acct_status)) = 'ACTIVE') AS n_active
FROM lot l
WHERE l.addr_key IS NOT NULL
GROUP BY l.addr_key
