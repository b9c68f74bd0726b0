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
                            WHERE w.addr_key = k.addr_key AND w.acct_num IS NOT NULL) d)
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
           linked_wtr_accts, addr_key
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
year_reads AS (
    SELECT DISTINCT acct_num, ub_meter_con_id, read_dt, consumption
    FROM keyed_reads
    WHERE read_dt >= TIMESTAMP '2024-01-01 00:00:00' AND read_dt < TIMESTAMP '2025-01-01 00:00:00'
),
flow AS (
    SELECT y.acct_num, sum(y.consumption) AS flow
    FROM year_reads y
    WHERE y.read_dt = (SELECT max(y2.read_dt) FROM year_reads y2 WHERE y2.acct_num = y.acct_num)
    GROUP BY y.acct_num
),
year_winter AS (
    SELECT k.acct_num, max(k.winter_average) AS winter_value
    FROM keyed_winters k
    WHERE year(k.effective_date) = 2024 AND k.winter_average IS NOT NULL
      AND k.effective_date = (SELECT max(k2.effective_date) FROM keyed_winters k2
                              WHERE k2.acct_num = k.acct_num AND year(k2.effective_date) = 2024
                                AND k2.winter_average IS NOT NULL)
    GROUP BY k.acct_num
),
water_accounts AS (SELECT DISTINCT acct_num, addr_key FROM water WHERE acct_num IS NOT NULL),
corrected AS (
    SELECT c.*,
           CASE WHEN c.swr_only = 'Y' AND c.billing_type = 'MONTHLY FLOW' THEN
                    (SELECT sum(f.flow) FROM water_accounts a JOIN flow f ON f.acct_num = a.acct_num
                     WHERE a.addr_key = c.addr_key)
                WHEN c.swr_only = 'Y' AND c.billing_type = 'WINTER AVERAGE' THEN
                    (SELECT sum(x.winter_value) FROM water_accounts a JOIN year_winter x ON x.acct_num = a.acct_num
                     WHERE a.addr_key = c.addr_key)
                WHEN c.swr_only = 'N' AND c.billing_type = 'WINTER AVERAGE' THEN
                    (SELECT CASE WHEN x.winter_value = 0 THEN 5 ELSE x.winter_value END
                     FROM year_winter x WHERE x.acct_num = c.acct_num)
                WHEN c.swr_only = 'N' AND c.billing_type = 'MONTHLY FLOW' THEN
                    (SELECT CASE WHEN f.flow = 0 THEN 5 ELSE f.flow END FROM flow f WHERE f.acct_num = c.acct_num)
           END AS consumption
    FROM classified c
)
SELECT acct_num, cycle, st_category, serv_addr, city, state, zip, serv_code, unit_type, solo, swr_only, billing_type, linked_wtr_accts, CAST(consumption AS DECIMAL(38, 2)) AS consumption FROM corrected
