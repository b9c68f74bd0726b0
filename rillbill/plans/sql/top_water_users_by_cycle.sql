WITH reads AS (SELECT DISTINCT * FROM meter_reads WHERE read_dt IS NOT NULL),
amc AS (
    SELECT cust_no, cust_sequence, CAST(year(read_dt) AS INTEGER) AS year, CAST(month(read_dt) AS INTEGER) AS month,
           sum(consumption) AS total, count(*) AS n_reads, count(DISTINCT ub_meter_con_id) AS n_meters
    FROM reads
    GROUP BY cust_no, cust_sequence, year(read_dt), month(read_dt)
),
totals AS (
    SELECT m.cust_no, m.cust_sequence, a.billing_cycle, sum(m.total) AS total
    FROM amc m JOIN accounts a ON a.cust_no = m.cust_no AND a.cust_sequence = m.cust_sequence
    WHERE m.year = 2023 AND a.billing_cycle IS NOT NULL
    GROUP BY m.cust_no, m.cust_sequence, a.billing_cycle
    HAVING sum(m.total) IS NOT NULL
),
ranked AS (
    SELECT t.*, CAST(1 + (SELECT count(*) FROM totals u WHERE u.billing_cycle = t.billing_cycle AND u.total > t.total)
                     AS INTEGER) AS rank
    FROM totals t
)
SELECT billing_cycle, cust_no, cust_sequence, CAST(total AS DECIMAL(38, 2)) AS total, rank FROM ranked WHERE rank <= 10
