SELECT w.cust_no, w.cust_sequence,
       CASE WHEN length(CAST(w.cust_no AS VARCHAR)) <= 6 AND length(CAST(w.cust_sequence AS VARCHAR)) <= 3
            THEN lpad(CAST(w.cust_no AS VARCHAR), 6, '0') || '-' || lpad(CAST(w.cust_sequence AS VARCHAR), 3, '0') END
           AS acct_num,
       max(w.winter_average) AS winter_average, w.effective_date
FROM winter_averages w
WHERE year(w.effective_date) = 2024 AND w.winter_average IS NOT NULL
  AND w.effective_date = (SELECT max(x.effective_date) FROM winter_averages x
                          WHERE x.cust_no = w.cust_no AND x.cust_sequence = w.cust_sequence
                            AND year(x.effective_date) = 2024 AND x.winter_average IS NOT NULL)
GROUP BY w.cust_no, w.cust_sequence, w.effective_date
