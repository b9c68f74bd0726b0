WITH rows AS (
    SELECT DISTINCT * FROM meter_reads WHERE read_dt IS NOT NULL AND consumption IS NOT NULL
),
ordered AS (
    SELECT r.*,
           count(*) OVER (PARTITION BY ub_meter_con_id, read_dt, entered_at) AS n_tied,
           row_number() OVER (PARTITION BY ub_meter_con_id ORDER BY read_dt, entered_at, meter_reading, consumption,
                              cust_no, cust_sequence, reading_period, reading_year, read_type, remarks) AS pos
    FROM rows r
),
paired AS (
    SELECT cur.ub_meter_con_id, cur.cust_no, cur.cust_sequence, cur.read_dt, cur.consumption,
           cur.meter_reading - prev.meter_reading AS dial_change, cur.n_tied, prev.n_tied AS prev_tied
    FROM ordered cur JOIN ordered prev ON prev.ub_meter_con_id = cur.ub_meter_con_id AND prev.pos = cur.pos - 1
)
SELECT ub_meter_con_id, cust_no, cust_sequence, read_dt, consumption, dial_change
FROM paired
WHERE n_tied = 1 AND prev_tied = 1 AND (consumption - dial_change < 0 OR consumption - dial_change >= 1)
