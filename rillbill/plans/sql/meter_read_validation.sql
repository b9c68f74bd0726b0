SELECT cust_no, cust_sequence, ub_meter_con_id, read_dt, consumption, entered_at, meter_reading,
       CASE WHEN read_dt IS NULL THEN 'NO READ DATE'
            WHEN consumption IS NULL THEN 'NO CONSUMPTION'
            WHEN consumption < 0 THEN 'NEGATIVE'
            WHEN reading_year IS NULL OR reading_year <> year(read_dt)
                 OR reading_period IS DISTINCT FROM month(read_dt) THEN 'PERIOD MISMATCH'
            ELSE 'OK' END AS status,
       count(*) AS n_copies
FROM meter_reads
GROUP BY cust_no, cust_sequence, ub_meter_con_id, read_dt, reading_period, reading_year, consumption,
         meter_reading, read_type, remarks, entered_at
