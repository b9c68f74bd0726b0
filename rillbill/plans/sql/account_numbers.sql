SELECT cust_no, cust_sequence,
       CASE WHEN length(CAST(cust_no AS VARCHAR)) <= 6 AND length(CAST(cust_sequence AS VARCHAR)) <= 3
            THEN lpad(CAST(cust_no AS VARCHAR), 6, '0') || '-' || lpad(CAST(cust_sequence AS VARCHAR), 3, '0') END AS acct_num
FROM accounts
