-- uses billing_run
SELECT coalesce(nullif(concat_ws(', ', CASE grouping(cycle) WHEN 0 THEN 'cycle' END, CASE grouping(billing_type) WHEN 0 THEN 'billing_type' END,
                                 CASE grouping(swr_only) WHEN 0 THEN 'swr_only' END), ''), 'ALL') AS level,
       cycle, billing_type, swr_only, count(*) AS n_accounts, count(*) FILTER (status <> 'OK') AS n_exceptions,
       sum(CAST(total AS DOUBLE) / n_sharing) AS consumption
FROM bill GROUP BY CUBE (cycle, billing_type, swr_only)
