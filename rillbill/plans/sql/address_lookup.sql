WITH acct AS (
    SELECT cust_no, cust_sequence, lot_no, billing_cycle, acct_status,
           CASE WHEN length(CAST(cust_no AS VARCHAR)) <= 6 AND length(CAST(cust_sequence AS VARCHAR)) <= 3
                THEN lpad(CAST(cust_no AS VARCHAR), 6, '0') || '-' || lpad(CAST(cust_sequence AS VARCHAR), 3, '0')
           END AS acct_num
    FROM accounts
),
lot AS (
    SELECT lot_no, misc_2, misc_16,
           trim(trim(street_number) || ' ' || trim(street_directional) || ' ' || trim(street_name)) AS serv_addr,
           trim(city) AS city, trim(state) AS state, trim(zip) AS zip
    FROM lots
),
svc AS (
    SELECT a.acct_num, a.billing_cycle AS cycle, r.service_code AS serv_code, l.misc_2 AS st_category,
           l.serv_addr, l.city, l.state, l.zip, upper(l.serv_addr) AS addr_key, l.misc_16
    FROM service_rates r
    JOIN acct a ON a.cust_no = r.cust_no AND a.cust_sequence = r.cust_sequence
    JOIN lot l ON l.lot_no = a.lot_no
    WHERE r.rate_final_date IS NULL
      AND upper(rtrim(a.acct_status)) = 'ACTIVE'
      AND a.billing_cycle IN (4, 5, 6)
),
sewer AS (
    SELECT * FROM svc WHERE upper(substr(serv_code, 1, 2)) IN ('SB', 'SF', 'SW')
),
water AS (
    SELECT * FROM svc
    WHERE upper(substr(serv_code, 1, 2)) IN ('WA', 'WB', 'WF')
      AND misc_16 IS NOT NULL AND upper(misc_16) NOT LIKE 'IRR%'
),
rows AS (
    SELECT 'SEWER' AS service, * FROM sewer
    UNION ALL
    SELECT 'WATER' AS service, * FROM water
)
SELECT service, acct_num, cycle, serv_code, st_category, serv_addr, city, state, zip, addr_key
FROM rows WHERE starts_with(addr_key, upper('2400  QUARRY'))
