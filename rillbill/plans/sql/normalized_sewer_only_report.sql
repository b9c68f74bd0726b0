WITH cleaned AS (
    SELECT lot_no, street_number, street_name,
           trim(regexp_replace(regexp_replace(upper(nfc_normalize(street_number)), '[^\p{L}\p{Nd} ]', ' ', 'g'), ' {2,}', ' ', 'g')) AS num,
           coalesce(trim(regexp_replace(regexp_replace(upper(nfc_normalize(street_directional)), '[^\p{L}\p{Nd} ]', ' ', 'g'), ' {2,}', ' ', 'g')), '') AS dir0,
           trim(regexp_replace(regexp_replace(upper(nfc_normalize(street_name)), '[^\p{L}\p{Nd} ]', ' ', 'g'), ' {2,}', ' ', 'g')) AS name0
    FROM lots
),
folded AS (
    SELECT lot_no, street_number, street_name, num,
           CASE dir0 WHEN 'NORTH' THEN 'N' WHEN 'SOUTH' THEN 'S' WHEN 'EAST' THEN 'E' WHEN 'WEST' THEN 'W' ELSE dir0 END AS dir,
           CASE WHEN regexp_matches(name0, '(^| )STREET$') THEN regexp_replace(name0, 'STREET$', 'ST')
                WHEN regexp_matches(name0, '(^| )AVENUE$') THEN regexp_replace(name0, 'AVENUE$', 'AVE')
                WHEN regexp_matches(name0, '(^| )BOULEVARD$') THEN regexp_replace(name0, 'BOULEVARD$', 'BLVD')
                WHEN regexp_matches(name0, '(^| )DRIVE$') THEN regexp_replace(name0, 'DRIVE$', 'DR')
                WHEN regexp_matches(name0, '(^| )COURT$') THEN regexp_replace(name0, 'COURT$', 'CT')
                WHEN regexp_matches(name0, '(^| )LANE$') THEN regexp_replace(name0, 'LANE$', 'LN')
                WHEN regexp_matches(name0, '(^| )ROAD$') THEN regexp_replace(name0, 'ROAD$', 'RD')
                WHEN regexp_matches(name0, '(^| )CIRCLE$') THEN regexp_replace(name0, 'CIRCLE$', 'CIR')
                ELSE name0 END AS street
    FROM cleaned
),
norm AS (
    SELECT lot_no,
           CASE WHEN street_number IS NULL OR street_name IS NULL THEN NULL
                WHEN num = '' AND street = '' THEN NULL
                ELSE array_to_string(list_filter([num, dir, street], lambda x: x <> ''), ' ') END AS norm_key
    FROM folded
),
acct AS (
    SELECT cust_no, cust_sequence, lot_no, billing_cycle, acct_status,
           CASE WHEN length(CAST(cust_no AS VARCHAR)) <= 6 AND length(CAST(cust_sequence AS VARCHAR)) <= 3
                THEN lpad(CAST(cust_no AS VARCHAR), 6, '0') || '-' || lpad(CAST(cust_sequence AS VARCHAR), 3, '0')
           END AS acct_num
    FROM accounts
),
lot AS (
    SELECT lots.lot_no, misc_2, misc_16, norm.norm_key,
           trim(trim(street_number) || ' ' || trim(street_directional) || ' ' || trim(street_name)) AS serv_addr,
           trim(city) AS city, trim(state) AS state, trim(zip) AS zip
    FROM lots JOIN norm ON norm.lot_no = lots.lot_no
),
svc AS (
    SELECT a.acct_num, a.billing_cycle AS cycle, r.service_code AS serv_code, l.misc_2 AS st_category,
           l.serv_addr, l.city, l.state, l.zip, upper(l.serv_addr) AS addr_key, l.norm_key, l.misc_16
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
links AS (
    SELECT s.*,
           CASE WHEN s.acct_num IS NOT NULL
                     AND EXISTS (SELECT 1 FROM water w WHERE w.acct_num = s.acct_num)
                THEN s.acct_num END AS solo
    FROM sewer s
),
linked AS (
    SELECT k.*,
           CASE WHEN k.solo IS NULL THEN 'Y' ELSE 'N' END AS swr_only,
           CASE WHEN k.solo IS NOT NULL THEN k.acct_num
                ELSE (SELECT string_agg(d.acct_num, ', ' ORDER BY d.acct_num)
                      FROM (SELECT DISTINCT w.acct_num FROM water w
                            WHERE w.norm_key = k.norm_key AND w.acct_num IS NOT NULL) d)
           END AS linked_wtr_accts,
           CASE WHEN upper(k.st_category) LIKE 'COM%' OR upper(k.st_category) LIKE 'IND%'
                     OR upper(k.st_category) LIKE 'INS%' THEN 'NON-RESIDENTIAL'
                WHEN upper(k.st_category) LIKE '%FAM%' THEN 'RESIDENTIAL'
           END AS unit_type
    FROM links k
),
classified AS (
    SELECT DISTINCT acct_num, cycle, st_category, serv_addr, city, state, zip, serv_code, unit_type, solo,
           swr_only,
           CASE unit_type WHEN 'RESIDENTIAL' THEN 'WINTER AVERAGE' WHEN 'NON-RESIDENTIAL' THEN 'MONTHLY FLOW' END
               AS billing_type,
           linked_wtr_accts, addr_key, norm_key
    FROM linked
),
keyed_reads AS (
    SELECT m.*,
           CASE WHEN length(CAST(m.cust_no AS VARCHAR)) <= 6 AND length(CAST(m.cust_sequence AS VARCHAR)) <= 3
                THEN lpad(CAST(m.cust_no AS VARCHAR), 6, '0') || '-' || lpad(CAST(m.cust_sequence AS VARCHAR), 3, '0')
           END AS acct_num
    FROM meter_reads m
),
keyed_winters AS (
    SELECT v.*,
           CASE WHEN length(CAST(v.cust_no AS VARCHAR)) <= 6 AND length(CAST(v.cust_sequence AS VARCHAR)) <= 3
                THEN lpad(CAST(v.cust_no AS VARCHAR), 6, '0') || '-' || lpad(CAST(v.cust_sequence AS VARCHAR), 3, '0')
           END AS acct_num
    FROM winter_averages v
),
history AS (
    SELECT w.acct_num, m.consumption, m.reading_period, m.reading_year, m.read_dt, w.serv_addr
    FROM keyed_reads m JOIN water w ON w.acct_num = m.acct_num
),
latest AS (
    SELECT DISTINCT acct_num, consumption, reading_period, reading_year, read_dt, serv_addr
    FROM history h
    WHERE h.read_dt = (SELECT max(h2.read_dt) FROM history h2 WHERE h2.acct_num = h.acct_num)
),
report AS (
    SELECT c.*,
           CASE c.billing_type
               WHEN 'MONTHLY FLOW' THEN
                   (SELECT sum(lr.consumption) FROM water w JOIN latest lr ON lr.acct_num = w.acct_num
                    WHERE w.norm_key = c.norm_key)
               WHEN 'WINTER AVERAGE' THEN
                   (SELECT sum(wv.winter_average) FROM water w JOIN keyed_winters wv ON wv.acct_num = w.acct_num
                    WHERE w.norm_key = c.norm_key)
           END AS consumption
    FROM classified c
    WHERE c.swr_only = 'Y'
)
SELECT DISTINCT acct_num, cycle, st_category, serv_addr, city, state, zip, serv_code, unit_type, solo, swr_only,
       billing_type, linked_wtr_accts, CAST(consumption AS DECIMAL(38, 2)) AS consumption
FROM report
