SELECT cust_no, cust_sequence, ub_meter_con_id, read_dt, reading_period, reading_year, consumption, meter_reading,
       read_type, remarks, entered_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cust_no, cust_sequence, ub_meter_con_id, read_dt
        ORDER BY entered_at DESC, consumption DESC NULLS LAST, meter_reading DESC NULLS LAST,
                 reading_period DESC NULLS LAST, reading_year DESC NULLS LAST, read_type DESC NULLS LAST,
                 remarks DESC NULLS LAST) AS pick
    FROM meter_reads
    WHERE read_dt IS NOT NULL
) ranked
WHERE pick = 1
