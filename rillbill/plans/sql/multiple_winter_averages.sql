SELECT cust_no, cust_sequence, count(*) AS n_rows, count(DISTINCT winter_average) AS n_values,
       min(winter_average) AS min_value, max(winter_average) AS max_value
FROM winter_averages
WHERE year(effective_date) = 2024
GROUP BY cust_no, cust_sequence
HAVING count(*) >= 2
