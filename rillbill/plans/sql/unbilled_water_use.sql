-- Accounts without an open water rate whose meters recorded water after their last one closed.
WITH water AS (
    SELECT cust_no, cust_sequence, rate_final_date
    FROM service_rates
    WHERE upper(left(service_code, 2)) IN ('WA', 'WB', 'WF')
),
reads AS (
    SELECT DISTINCT r.*, (SELECT max(w.rate_final_date) FROM water w
                          WHERE w.cust_no = r.cust_no AND w.cust_sequence = r.cust_sequence) AS covered_until
    FROM meter_reads r
    WHERE r.read_dt IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM water w WHERE w.cust_no = r.cust_no AND w.cust_sequence = r.cust_sequence
                      AND w.rate_final_date IS NULL)
)
SELECT cust_no, cust_sequence, covered_until, min(read_dt) AS first_read_dt, max(read_dt) AS last_read_dt,
       count(*) AS n_reads, CAST(sum(consumption) AS DECIMAL(38, 2)) AS unbilled
FROM reads
WHERE covered_until IS NULL OR CAST(read_dt AS DATE) > covered_until
GROUP BY ALL
HAVING sum(consumption) > 0
