WITH reads AS (SELECT DISTINCT * FROM meter_reads WHERE read_dt IS NOT NULL)
SELECT cust_no, cust_sequence, CAST(year(read_dt) AS INTEGER) AS year, CAST(month(read_dt) AS INTEGER) AS month,
       CAST(sum(consumption) AS DECIMAL(38, 2)) AS total, count(*) AS n_reads,
       count(DISTINCT ub_meter_con_id) AS n_meters
FROM reads
GROUP BY cust_no, cust_sequence, year(read_dt), month(read_dt)
