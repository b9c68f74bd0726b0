WITH lot AS (
    SELECT lot_no,
           upper(trim(trim(street_number) || ' ' || trim(street_directional) || ' ' || trim(street_name))) AS addr_key
    FROM lots
),
metered AS (SELECT DISTINCT cust_no, cust_sequence FROM meter_reads)
SELECT l.addr_key, CAST(count(*) AS DOUBLE) AS approx_accounts
FROM metered m
JOIN accounts a ON a.cust_no = m.cust_no AND a.cust_sequence = m.cust_sequence
JOIN lot l ON l.lot_no = a.lot_no
WHERE l.addr_key IS NOT NULL
GROUP BY l.addr_key
