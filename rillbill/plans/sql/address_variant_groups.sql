WITH cleaned AS (
    SELECT lot_no, street_number, street_name,
           trim(regexp_replace(regexp_replace(upper(nfc_normalize(street_number)), '[^\p{L}\p{Nd} ]', ' ', 'g'), ' {2,}', ' ', 'g')) AS num,
           coalesce(trim(regexp_replace(regexp_replace(upper(nfc_normalize(street_directional)), '[^\p{L}\p{Nd} ]', ' ', 'g'), ' {2,}', ' ', 'g')), '') AS dir0,
           trim(regexp_replace(regexp_replace(upper(nfc_normalize(street_name)), '[^\p{L}\p{Nd} ]', ' ', 'g'), ' {2,}', ' ', 'g')) AS name0
    FROM lots
),
folded AS (
    SELECT lot_no, street_number, street_name, num,
           CASE dir0 WHEN 'NORTH' THEN 'N' WHEN 'SOUTH' THEN 'S' WHEN 'EAST' THEN 'E' WHEN 'WEST' THEN 'W' ELSE dir0 END AS dir,
           CASE WHEN regexp_matches(name0, '(^| )STREET$') THEN regexp_replace(name0, 'STREET$', 'ST')
                WHEN regexp_matches(name0, '(^| )AVENUE$') THEN regexp_replace(name0, 'AVENUE$', 'AVE')
                WHEN regexp_matches(name0, '(^| )BOULEVARD$') THEN regexp_replace(name0, 'BOULEVARD$', 'BLVD')
                WHEN regexp_matches(name0, '(^| )DRIVE$') THEN regexp_replace(name0, 'DRIVE$', 'DR')
                WHEN regexp_matches(name0, '(^| )COURT$') THEN regexp_replace(name0, 'COURT$', 'CT')
                WHEN regexp_matches(name0, '(^| )LANE$') THEN regexp_replace(name0, 'LANE$', 'LN')
                WHEN regexp_matches(name0, '(^| )ROAD$') THEN regexp_replace(name0, 'ROAD$', 'RD')
                WHEN regexp_matches(name0, '(^| )CIRCLE$') THEN regexp_replace(name0, 'CIRCLE$', 'CIR')
                ELSE name0 END AS street
    FROM cleaned
),
norm AS (
    SELECT lot_no,
           CASE WHEN street_number IS NULL OR street_name IS NULL THEN NULL
                WHEN num = '' AND street = '' THEN NULL
                ELSE array_to_string(list_filter([num, dir, street], lambda x: x <> ''), ' ') END AS norm_key
    FROM folded
),
addressed AS (
    SELECT l.lot_no, n.norm_key,
           trim(trim(l.street_number) || ' ' || trim(l.street_directional) || ' ' || trim(l.street_name)) AS serv_addr
    FROM lots l JOIN norm n ON n.lot_no = l.lot_no
    WHERE n.norm_key IS NOT NULL
)
SELECT norm_key, count(DISTINCT upper(serv_addr)) AS n_variants, count(*) AS n_lots,
       list_sort(list_distinct(list(serv_addr) FILTER (WHERE serv_addr IS NOT NULL))) AS variants
FROM addressed
GROUP BY norm_key
HAVING count(DISTINCT upper(serv_addr)) >= 2
