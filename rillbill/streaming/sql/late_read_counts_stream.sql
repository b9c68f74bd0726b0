WITH late AS (
    SELECT r.*
    FROM meter_reads r
    WHERE r.read_dt IS NOT NULL
      AND EXISTS (SELECT 1 FROM meter_reads o
                  WHERE o.ub_meter_con_id = r.ub_meter_con_id
                    AND o.entered_at < r.entered_at AND o.read_dt > r.read_dt)
)
SELECT cust_no, cust_sequence, count(*) AS n_late,
       max(epoch_us(entered_at) - epoch_us(read_dt)) / 86400000000.0 AS max_lag_days
FROM late
GROUP BY cust_no, cust_sequence
