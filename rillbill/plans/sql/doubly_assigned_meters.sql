WITH held AS (SELECT DISTINCT * FROM meter_reads WHERE read_dt IS NOT NULL),
span AS (
    SELECT ub_meter_con_id, cust_no, cust_sequence, min(read_dt) AS lo, max(read_dt) AS hi FROM held GROUP BY ALL
),
pair AS (
    SELECT a.ub_meter_con_id, a.cust_no AS a_cust_no, a.cust_sequence AS a_cust_sequence, b.cust_no AS b_cust_no,
           b.cust_sequence AS b_cust_sequence, greatest(a.lo, b.lo) AS overlap_from, least(a.hi, b.hi) AS overlap_to
    FROM span a JOIN span b ON a.ub_meter_con_id = b.ub_meter_con_id
     AND (a.cust_no, a.cust_sequence) < (b.cust_no, b.cust_sequence) AND a.lo < b.hi AND b.lo < a.hi
)
SELECT p.*,
       (SELECT sum(h.consumption) FROM held h WHERE h.ub_meter_con_id = p.ub_meter_con_id AND h.cust_no = p.a_cust_no
        AND h.cust_sequence = p.a_cust_sequence AND h.read_dt BETWEEN p.overlap_from AND p.overlap_to) AS a_usage,
       (SELECT sum(h.consumption) FROM held h WHERE h.ub_meter_con_id = p.ub_meter_con_id AND h.cust_no = p.b_cust_no
        AND h.cust_sequence = p.b_cust_sequence AND h.read_dt BETWEEN p.overlap_from AND p.overlap_to) AS b_usage
FROM pair p
