-- One billing run: sewer accounts, water accounts with the values they add, and what each sewer account is billed on.
WITH cleaned AS (
    SELECT lot_no, misc_2, misc_16, street_number, street_name,
           trim(regexp_replace(regexp_replace(upper(nfc_normalize(street_number)), '[^\p{L}\p{Nd} ]', ' ', 'g'), ' {2,}', ' ', 'g')) AS num,
           coalesce(trim(regexp_replace(regexp_replace(upper(nfc_normalize(street_directional)), '[^\p{L}\p{Nd} ]', ' ', 'g'), ' {2,}', ' ', 'g')), '') AS dir,
           trim(regexp_replace(regexp_replace(upper(nfc_normalize(street_name)), '[^\p{L}\p{Nd} ]', ' ', 'g'), ' {2,}', ' ', 'g')) AS street
    FROM lots
),
spelled (word, short) AS (
    VALUES ('STREET', 'ST'), ('AVENUE', 'AVE'), ('BOULEVARD', 'BLVD'), ('DRIVE', 'DR'), ('COURT', 'CT'), ('LANE', 'LN'),
           ('ROAD', 'RD'), ('CIRCLE', 'CIR')
),
placed AS (
    SELECT lot_no, misc_2, misc_16,
           CASE WHEN street_number IS NOT NULL AND street_name IS NOT NULL AND (num <> '' OR street <> '') THEN
               array_to_string(list_filter([num, CASE WHEN dir IN ('NORTH', 'SOUTH', 'EAST', 'WEST') THEN dir[1] ELSE dir END,
                   coalesce((SELECT regexp_replace(street, s.word || '$', s.short) FROM spelled s
                             WHERE regexp_matches(street, '(^| )' || s.word || '$')), street)], lambda x: x <> ''), ' ')
           END AS norm_key
    FROM cleaned
),
service AS (
    SELECT a.cust_no, a.cust_sequence, a.billing_cycle AS cycle, p.norm_key, p.misc_2, p.misc_16,
           upper(substr(r.service_code, 1, 2)) AS code,
           CASE WHEN a.cust_no < 1000000 AND a.cust_sequence < 1000
                THEN lpad(CAST(a.cust_no AS VARCHAR), 6, '0') || '-' || lpad(CAST(a.cust_sequence AS VARCHAR), 3, '0')
           END AS acct_num
    FROM service_rates r JOIN accounts a USING (cust_no, cust_sequence) JOIN placed p USING (lot_no)
    WHERE r.rate_final_date IS NULL AND upper(rtrim(a.acct_status)) = 'ACTIVE' AND a.billing_cycle IN (4, 5, 6)
),
water AS (
    SELECT DISTINCT cust_no, cust_sequence, acct_num, norm_key FROM service
    WHERE code IN ('WA', 'WB', 'WF') AND upper(misc_16) NOT LIKE 'IRR%' AND acct_num IS NOT NULL
),
sewer AS (
    SELECT DISTINCT cust_no, cust_sequence, acct_num, cycle, norm_key,
           CASE WHEN regexp_matches(upper(misc_2), '^(COM|IND|INS)') THEN 'MONTHLY FLOW'
                WHEN upper(misc_2) LIKE '%FAM%' THEN 'WINTER AVERAGE' END AS billing_type,
           CASE WHEN acct_num IN (SELECT w.acct_num FROM water w) THEN 'N' ELSE 'Y' END AS swr_only
    FROM service WHERE code IN ('SB', 'SF', 'SW')
),
water_value AS (
    SELECT w.norm_key, w.acct_num, 'MONTHLY FLOW' AS billing_type, sum(m.consumption) AS amount, CAST(m.read_dt AS DATE) AS as_of
    FROM water w
    JOIN (SELECT DISTINCT cust_no, cust_sequence, ub_meter_con_id, read_dt, consumption FROM meter_reads) m USING (cust_no, cust_sequence)
    WHERE m.read_dt = (SELECT max(n.read_dt) FROM meter_reads n
                       WHERE n.cust_no = w.cust_no AND n.cust_sequence = w.cust_sequence AND year(n.read_dt) = 2024)
    GROUP BY ALL
    UNION ALL
    SELECT w.norm_key, w.acct_num, 'WINTER AVERAGE', max(v.winter_average), v.effective_date
    FROM water w JOIN winter_averages v USING (cust_no, cust_sequence)
    WHERE v.effective_date = (SELECT max(u.effective_date) FROM winter_averages u
                              WHERE u.cust_no = w.cust_no AND u.cust_sequence = w.cust_sequence
                                AND year(u.effective_date) = 2024 AND u.winter_average IS NOT NULL)
    GROUP BY ALL
),
part AS (
    SELECT s.*, v.acct_num AS water_acct_num, v.as_of,
           CASE WHEN s.swr_only = 'N' AND v.amount = 0 THEN 5 ELSE v.amount END AS amount
    FROM sewer s JOIN water_value v ON v.billing_type = s.billing_type AND v.amount IS NOT NULL
     AND CASE s.swr_only WHEN 'Y' THEN v.norm_key = s.norm_key ELSE v.acct_num = s.acct_num END
),
bill AS (
    SELECT s.*, t.total,
           CASE WHEN t.total IS NULL THEN NULL WHEN s.swr_only = 'N' THEN 1
                ELSE (SELECT count(*) FROM sewer o
                      WHERE o.swr_only = 'Y' AND o.norm_key = s.norm_key AND o.billing_type = s.billing_type) END AS n_sharing,
           CASE WHEN s.billing_type IS NULL THEN 'NO BILLING TYPE'
                WHEN s.swr_only = 'Y' AND NOT EXISTS (SELECT 1 FROM water w WHERE w.norm_key = s.norm_key) THEN 'NO WATER ACCOUNT'
                WHEN t.total IS NULL THEN 'NO USAGE' ELSE 'OK' END AS status
    FROM sewer s LEFT JOIN (SELECT cust_no, cust_sequence, sum(amount) AS total FROM part GROUP BY ALL) t USING (cust_no, cust_sequence)
)
