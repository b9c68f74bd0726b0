SELECT 'accounts' AS table_name, count(*) AS rows_read,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS repeated_rows,
       count(*) FILTER (WHERE cust_no IS NULL OR cust_sequence IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE lot_no IS NOT NULL AND lot_no NOT IN (SELECT lot_no FROM lots WHERE lot_no IS NOT NULL)) AS orphan_rows
FROM accounts
UNION ALL
SELECT 'service_rates', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM service_rates)),
       count(*) FILTER (WHERE cust_no IS NULL OR cust_sequence IS NULL),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.cust_no = s.cust_no AND a.cust_sequence = s.cust_sequence))
FROM service_rates s
UNION ALL
SELECT 'lots', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lots)),
       count(*) FILTER (WHERE lot_no IS NULL), 0
FROM lots
UNION ALL
SELECT 'winter_averages', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM winter_averages)),
       count(*) FILTER (WHERE cust_no IS NULL OR cust_sequence IS NULL),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.cust_no = w.cust_no AND a.cust_sequence = w.cust_sequence))
FROM winter_averages w
UNION ALL
SELECT 'meter_reads', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM meter_reads)),
       count(*) FILTER (WHERE cust_no IS NULL OR cust_sequence IS NULL),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.cust_no = m.cust_no AND a.cust_sequence = m.cust_sequence))
FROM meter_reads m
