SELECT a.cust_no, a.cust_sequence, a.acct_status,
       EXISTS (SELECT 1 FROM service_rates r WHERE r.cust_no = a.cust_no AND r.cust_sequence = a.cust_sequence
               AND r.rate_final_date IS NULL AND upper(substr(r.service_code, 1, 2)) IN ('SB', 'SF', 'SW')) AS has_open_sewer,
       EXISTS (SELECT 1 FROM service_rates r WHERE r.cust_no = a.cust_no AND r.cust_sequence = a.cust_sequence
               AND r.rate_final_date IS NULL AND upper(substr(r.service_code, 1, 2)) IN ('WA', 'WB', 'WF')) AS has_open_water
FROM accounts a
WHERE length(CAST(a.cust_no AS VARCHAR)) > 6 OR length(CAST(a.cust_sequence AS VARCHAR)) > 3
