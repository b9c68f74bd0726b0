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
own_winter AS (
    SELECT DISTINCT c.*, x.winter_average AS winter_avg
    FROM classified c
    LEFT JOIN LATERAL (
        SELECT DISTINCT v.winter_average
        FROM water w JOIN keyed_winters v ON v.acct_num = w.acct_num
        WHERE w.addr_key = c.addr_key AND year(v.effective_date) = 2024
          AND c.billing_type = 'WINTER AVERAGE' AND c.swr_only = 'N'
    ) x ON TRUE
),
own_flow AS (
    SELECT DISTINCT o.*, y.consumption AS cons_to_use
    FROM own_winter o
    LEFT JOIN LATERAL (
        SELECT lr.consumption FROM latest lr
        WHERE lr.acct_num = o.acct_num AND o.billing_type = 'MONTHLY FLOW' AND o.swr_only = 'N'
    ) y ON TRUE
),
billed AS (
    SELECT DISTINCT o.acct_num, o.cycle, o.st_category, o.serv_addr, o.city, o.state, o.zip, o.serv_code, o.unit_type,
           o.solo, o.swr_only, o.billing_type, o.linked_wtr_accts,
           CASE WHEN o.swr_only = 'Y' THEN
                    CASE o.billing_type
                        WHEN 'MONTHLY FLOW' THEN
                            (SELECT sum(lr.consumption) FROM water w JOIN latest lr ON lr.acct_num = w.acct_num
                             WHERE w.addr_key = o.addr_key)
                        WHEN 'WINTER AVERAGE' THEN
                            (SELECT sum(wv.winter_average) FROM water w JOIN keyed_winters wv ON wv.acct_num = w.acct_num
                             WHERE w.addr_key = o.addr_key)
                    END
                WHEN o.billing_type = 'WINTER AVERAGE' THEN o.winter_avg
                WHEN o.billing_type = 'MONTHLY FLOW' THEN o.cons_to_use
           END AS consumption
    FROM own_flow o
),
counts AS (
    SELECT 'sewer_services' AS stage, (SELECT count(*) FROM sewer WHERE acct_num = '000100-001') AS n_rows
    UNION ALL SELECT 'water_services', (SELECT count(*) FROM water WHERE acct_num = '000100-001')
    UNION ALL SELECT 'sewer_water_links', (SELECT count(*) FROM linked WHERE acct_num = '000100-001')
    UNION ALL SELECT 'classified_sewer_accounts', (SELECT count(*) FROM classified WHERE acct_num = '000100-001')
    UNION ALL SELECT 'water_winter_history',
        (SELECT count(*) FROM water w JOIN keyed_winters v ON v.acct_num = w.acct_num WHERE w.acct_num = '000100-001')
    UNION ALL SELECT 'own_winter_average', (SELECT count(*) FROM own_winter WHERE acct_num = '000100-001')
    UNION ALL SELECT 'water_meter_history', (SELECT count(*) FROM history WHERE acct_num = '000100-001')
    UNION ALL SELECT 'latest_meter_reads', (SELECT count(*) FROM latest WHERE acct_num = '000100-001')
    UNION ALL SELECT 'own_monthly_flow', (SELECT count(*) FROM own_flow WHERE acct_num = '000100-001')
    UNION ALL SELECT 'billable_consumption_report', (SELECT count(*) FROM billed WHERE acct_num = '000100-001')
    UNION ALL SELECT 'sewer_only_report', (SELECT count(*) FROM billed WHERE acct_num = '000100-001' AND swr_only = 'Y')
)
SELECT stage, n_rows FROM counts
