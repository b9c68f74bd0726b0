SELECT cust_no, cust_sequence, ub_meter_con_id, read_dt, reading_period, reading_year, consumption, meter_reading,
       read_type, remarks, entered_at, count(*) AS n_copies
FROM meter_reads
GROUP BY ALL
HAVING count(*) >= 2
