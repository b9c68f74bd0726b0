WITH typed AS (
    SELECT lot_no, misc_2 AS st_category,
           CASE WHEN upper(misc_2) LIKE 'COM%' OR upper(misc_2) LIKE 'IND%' OR upper(misc_2) LIKE 'INS%'
                    THEN 'NON-RESIDENTIAL'
                WHEN upper(misc_2) LIKE '%FAM%' THEN 'RESIDENTIAL'
           END AS unit_type
    FROM lots
)
SELECT lot_no, st_category, unit_type,
       CASE unit_type WHEN 'RESIDENTIAL' THEN 'WINTER AVERAGE' WHEN 'NON-RESIDENTIAL' THEN 'MONTHLY FLOW' END
           AS billing_type
FROM typed
