WITH reads AS (SELECT DISTINCT * FROM meter_reads WHERE read_dt IS NOT NULL),
amc AS (
    SELECT cust_no, cust_sequence, CAST(year(read_dt) AS INTEGER) AS year, CAST(month(read_dt) AS INTEGER) AS month,
           sum(consumption) AS total, count(*) AS n_reads, count(DISTINCT ub_meter_con_id) AS n_meters
    FROM reads
    GROUP BY cust_no, cust_sequence, year(read_dt), month(read_dt)
),
typed AS (
    SELECT m.*, CASE WHEN upper(l.misc_2) LIKE 'COM%' OR upper(l.misc_2) LIKE 'IND%' OR upper(l.misc_2) LIKE 'INS%'
                          THEN 'NON-RESIDENTIAL'
                     WHEN upper(l.misc_2) LIKE '%FAM%' THEN 'RESIDENTIAL' END AS unit_type
    FROM amc m
    JOIN accounts a ON a.cust_no = m.cust_no AND a.cust_sequence = m.cust_sequence
    JOIN lots l ON l.lot_no = a.lot_no
)
SELECT year, month, unit_type, CAST(sum(total) AS DECIMAL(38, 2)) AS total,
       count(DISTINCT (cust_no, cust_sequence)) AS n_accounts
FROM typed
GROUP BY year, month, unit_type
