WITH months AS (
    SELECT DISTINCT ub_meter_con_id, cust_no, cust_sequence, year(read_dt) * 12 + month(read_dt) - 1 AS m
    FROM meter_reads WHERE read_dt IS NOT NULL
),
spans AS (
    SELECT ub_meter_con_id, cust_no, cust_sequence, min(m) AS lo, max(m) AS hi
    FROM months GROUP BY ub_meter_con_id, cust_no, cust_sequence
),
every_month AS (
    SELECT s.ub_meter_con_id, s.cust_no, s.cust_sequence, g.m
    FROM spans s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS m) g
)
SELECT e.ub_meter_con_id, e.cust_no, e.cust_sequence, CAST(e.m // 12 AS INTEGER) AS year,
       CAST(e.m % 12 + 1 AS INTEGER) AS month
FROM every_month e
WHERE NOT EXISTS (SELECT 1 FROM months x WHERE x.ub_meter_con_id = e.ub_meter_con_id AND x.cust_no = e.cust_no
                  AND x.cust_sequence = e.cust_sequence AND x.m = e.m)
