WITH reads AS (SELECT DISTINCT * FROM meter_reads WHERE read_dt IS NOT NULL),
amc AS (
    SELECT cust_no, cust_sequence, CAST(year(read_dt) AS INTEGER) AS year, CAST(month(read_dt) AS INTEGER) AS month,
           sum(consumption) AS total, count(*) AS n_reads, count(DISTINCT ub_meter_con_id) AS n_meters
    FROM reads
    GROUP BY cust_no, cust_sequence, year(read_dt), month(read_dt)
),
indexed AS (SELECT *, year * 12 + month - 1 AS m FROM amc)
SELECT i.cust_no, i.cust_sequence, i.year, i.month,
       (SELECT CAST(sum(j.total) AS DECIMAL(38, 2)) FROM indexed j
        WHERE j.cust_no = i.cust_no AND j.cust_sequence = i.cust_sequence AND j.m BETWEEN i.m - 11 AND i.m) AS rolling_12,
       (SELECT CAST(count(*) AS INTEGER) FROM indexed j
        WHERE j.cust_no = i.cust_no AND j.cust_sequence = i.cust_sequence AND j.m BETWEEN i.m - 11 AND i.m) AS months_present
FROM indexed i
