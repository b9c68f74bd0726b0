SELECT * FROM (
    SELECT cust_no, cust_sequence, ub_meter_con_id, read_dt, reading_period, reading_year,
           CASE WHEN reading_year IS NULL THEN 'YEAR MISSING'
                WHEN reading_year <> year(read_dt) THEN 'YEAR'
                WHEN reading_period IS DISTINCT FROM month(read_dt) THEN 'PERIOD'
           END AS kind
    FROM meter_reads
    WHERE read_dt IS NOT NULL
) t
WHERE kind IS NOT NULL
