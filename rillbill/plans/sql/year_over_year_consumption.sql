WITH reads AS (SELECT DISTINCT * FROM meter_reads WHERE read_dt IS NOT NULL),
amc AS (
    SELECT cust_no, cust_sequence, CAST(year(read_dt) AS INTEGER) AS year, CAST(month(read_dt) AS INTEGER) AS month,
           sum(consumption) AS total, count(*) AS n_reads, count(DISTINCT ub_meter_con_id) AS n_meters
    FROM reads
    GROUP BY cust_no, cust_sequence, year(read_dt), month(read_dt)
),
yearly AS (SELECT cust_no, cust_sequence, year, sum(total) AS total FROM amc GROUP BY cust_no, cust_sequence, year)
SELECT y.cust_no, y.cust_sequence, y.year, CAST(y.total AS DECIMAL(38, 2)) AS total,
       CAST(p.total AS DECIMAL(38, 2)) AS prior_total,
       CASE WHEN p.total <> 0 THEN CAST(y.total - p.total AS DOUBLE) / CAST(p.total AS DOUBLE) * 100 END AS change_pct
FROM yearly y
LEFT JOIN yearly p ON p.cust_no = y.cust_no AND p.cust_sequence = y.cust_sequence AND p.year = y.year - 1
