-- Compares every dial value with the one before it instead of keeping running totals.
WITH kept AS (
    SELECT * FROM meter_reads WHERE read_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cust_no, cust_sequence, ub_meter_con_id, read_dt
                               ORDER BY entered_at DESC, consumption DESC NULLS LAST, meter_reading DESC NULLS LAST) = 1
),
dial AS (
    SELECT *, coalesce(meter_reading < lag(meter_reading) OVER meter, true) AS fresh FROM kept WHERE meter_reading IS NOT NULL
    WINDOW meter AS (PARTITION BY cust_no, cust_sequence, ub_meter_con_id ORDER BY read_dt)
),
numbered AS (
    SELECT *, (SELECT count(*) FROM dial s WHERE s.fresh AND s.cust_no = d.cust_no AND s.cust_sequence = d.cust_sequence
               AND s.ub_meter_con_id = d.ub_meter_con_id AND s.read_dt <= d.read_dt) AS epoch
    FROM dial d
),
span AS (
    SELECT cust_no, cust_sequence, ub_meter_con_id, epoch, min(read_dt) AS first_read_dt, max(read_dt) AS last_read_dt,
           max(meter_reading) - min(meter_reading) AS dial_usage
    FROM numbered GROUP BY ALL
),
billed AS (
    SELECT s.*, coalesce((SELECT sum(k.consumption) FROM kept k
                          WHERE k.cust_no = s.cust_no AND k.cust_sequence = s.cust_sequence AND k.ub_meter_con_id = s.ub_meter_con_id
                            AND k.read_dt > s.first_read_dt AND k.read_dt <= s.last_read_dt), 0) AS billed_usage
    FROM span s
)
SELECT *, billed_usage - dial_usage AS difference FROM billed
