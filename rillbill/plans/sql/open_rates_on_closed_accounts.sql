SELECT r.cust_no, r.cust_sequence, r.service_code, a.acct_status, count(*) AS n_rows
FROM service_rates r JOIN accounts a ON a.cust_no = r.cust_no AND a.cust_sequence = r.cust_sequence
WHERE r.rate_final_date IS NULL
  AND (a.acct_status IS NULL OR upper(rtrim(a.acct_status)) <> 'ACTIVE')
GROUP BY r.cust_no, r.cust_sequence, r.service_code, a.acct_status
