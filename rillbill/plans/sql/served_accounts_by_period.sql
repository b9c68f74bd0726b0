-- Exact counts, which the summaries equal up to some 16,000 accounts.
WITH served AS (
    SELECT DISTINCT a.billing_cycle, cust_no, cust_sequence, year(m.read_dt) * 12 + month(m.read_dt) - 1 AS m
    FROM meter_reads m JOIN accounts a USING (cust_no, cust_sequence) WHERE m.read_dt IS NOT NULL
),
months AS (SELECT DISTINCT billing_cycle, m FROM served)
SELECT t.billing_cycle, t.m // 12 AS year, t.m % 12 + 1 AS month, CAST(count(DISTINCT (s.cust_no, s.cust_sequence)) AS DOUBLE) AS approx_accounts
FROM months t JOIN served s ON s.billing_cycle IS NOT DISTINCT FROM t.billing_cycle AND s.m BETWEEN t.m - 11 AND t.m
GROUP BY t.billing_cycle, t.m
