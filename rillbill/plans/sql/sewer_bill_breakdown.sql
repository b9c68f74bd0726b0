-- uses billing_run
SELECT cust_no, cust_sequence, water_acct_num, billing_type, CAST(amount AS DECIMAL(38, 2)) AS amount, as_of FROM part
