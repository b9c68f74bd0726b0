SELECT r.cust_no, r.cust_sequence,
       CASE WHEN length(CAST(r.cust_no AS VARCHAR)) <= 6 AND length(CAST(r.cust_sequence AS VARCHAR)) <= 3
            THEN lpad(CAST(r.cust_no AS VARCHAR), 6, '0') || '-' || lpad(CAST(r.cust_sequence AS VARCHAR), 3, '0') END
           AS acct_num,
       r.ub_meter_con_id, r.read_dt, r.consumption, count(*) AS n_rows
FROM meter_reads r
WHERE r.read_dt = (SELECT max(x.read_dt) FROM meter_reads x WHERE x.cust_no = r.cust_no
                   AND x.cust_sequence = r.cust_sequence AND x.ub_meter_con_id = r.ub_meter_con_id)
GROUP BY r.cust_no, r.cust_sequence, r.ub_meter_con_id, r.read_dt, r.consumption
