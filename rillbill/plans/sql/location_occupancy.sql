SELECT cust_no, count(*) AS n_sequences, min(cust_sequence) AS first_sequence, max(cust_sequence) AS last_sequence,
       count(*) FILTER (WHERE upper(rtrim(acct_status)) = 'ACTIVE') AS n_active,
       max(cust_sequence) FILTER (WHERE upper(rtrim(acct_status)) = 'ACTIVE') AS current_sequence
FROM accounts
GROUP BY cust_no
