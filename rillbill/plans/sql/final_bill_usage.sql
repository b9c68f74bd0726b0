WITH kept AS (
    SELECT * FROM meter_reads WHERE read_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cust_no, cust_sequence, ub_meter_con_id, read_dt
                               ORDER BY entered_at DESC, consumption DESC NULLS LAST, meter_reading DESC NULLS LAST) = 1
),
closed AS (
    SELECT cust_no, cust_sequence, max(rate_final_date) AS covered_until, max(rate_final_date) + INTERVAL 1 DAY AS closing
    FROM service_rates WHERE upper(substr(service_code, 1, 2)) IN ('WA', 'WB', 'WF')
    GROUP BY ALL HAVING count(*) = count(rate_final_date)
),
around AS (
    SELECT k.cust_no, k.cust_sequence, k.ub_meter_con_id, c.covered_until, c.closing,
           max(k.read_dt) FILTER (k.read_dt < c.closing) AS last_read_dt, min(k.read_dt) FILTER (k.read_dt >= c.closing) AS next_read_dt
    FROM kept k JOIN closed c USING (cust_no, cust_sequence) GROUP BY ALL HAVING last_read_dt IS NOT NULL
),
measured AS (
    SELECT a.*, k.consumption, coalesce(a.next_read_dt, a.last_read_dt) AS until,
           CASE WHEN a.next_read_dt IS NOT NULL THEN a.last_read_dt
                ELSE (SELECT max(b.read_dt) FROM kept b WHERE b.cust_no = a.cust_no AND b.cust_sequence = a.cust_sequence
                      AND b.ub_meter_con_id = a.ub_meter_con_id AND b.read_dt < a.last_read_dt) END AS since
    FROM around a JOIN kept k ON k.cust_no = a.cust_no AND k.cust_sequence = a.cust_sequence
     AND k.ub_meter_con_id = a.ub_meter_con_id AND k.read_dt = coalesce(a.next_read_dt, a.last_read_dt)
),
used AS (
    SELECT *, CASE WHEN consumption >= 0 THEN CAST(consumption AS DOUBLE) * epoch(closing - last_read_dt) / epoch(until - since) END AS closing_usage
    FROM measured
)
SELECT cust_no, cust_sequence, ub_meter_con_id, covered_until, last_read_dt, next_read_dt, closing_usage,
       CASE WHEN closing_usage IS NULL THEN 'UNKNOWN' WHEN next_read_dt IS NOT NULL THEN 'BETWEEN READS' ELSE 'CARRIED FORWARD' END AS basis
FROM used
