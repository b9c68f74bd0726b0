SELECT cust_no, cust_sequence, upper(trim(service_code)) AS code_key, count(*) AS n_rows,
       count(DISTINCT service_code) AS n_spellings
FROM service_rates
WHERE rate_final_date IS NULL AND service_code IS NOT NULL
GROUP BY cust_no, cust_sequence, upper(trim(service_code))
HAVING count(*) >= 2
