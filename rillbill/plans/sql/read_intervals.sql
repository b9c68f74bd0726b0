WITH times AS (
    SELECT DISTINCT ub_meter_con_id, cust_no, cust_sequence, read_dt FROM meter_reads WHERE read_dt IS NOT NULL
),
gaps AS (
    SELECT t.*,
           (epoch_us(t.read_dt) - epoch_us((SELECT max(u.read_dt) FROM times u
                 WHERE u.ub_meter_con_id = t.ub_meter_con_id AND u.cust_no = t.cust_no
                   AND u.cust_sequence = t.cust_sequence AND u.read_dt < t.read_dt))) / 86400000000.0 AS gap
    FROM times t
)
SELECT ub_meter_con_id, cust_no, cust_sequence, count(*) AS n_reads, min(read_dt) AS first_read,
       max(read_dt) AS last_read, max(gap) AS max_gap_days
FROM gaps
GROUP BY ub_meter_con_id, cust_no, cust_sequence
