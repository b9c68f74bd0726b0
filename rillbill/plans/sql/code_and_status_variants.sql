SELECT 'acct_status' AS column_name, acct_status AS stored_value, upper(trim(acct_status)) AS folded_value,
       count(*) AS n_rows, upper(rtrim(acct_status)) = 'ACTIVE' AS accepted
FROM accounts
WHERE acct_status IS NOT NULL AND acct_status <> upper(trim(acct_status))
GROUP BY acct_status
UNION ALL
SELECT 'service_code', service_code, upper(trim(service_code)), count(*),
       upper(substr(service_code, 1, 2)) IN ('SB', 'SF', 'SW', 'WA', 'WB', 'WF')
FROM service_rates
WHERE service_code IS NOT NULL AND service_code <> upper(trim(service_code))
GROUP BY service_code
