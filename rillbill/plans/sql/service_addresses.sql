SELECT lot_no,
       trim(trim(street_number) || ' ' || trim(street_directional) || ' ' || trim(street_name)) AS serv_addr,
       trim(city) AS city, trim(state) AS state, trim(zip) AS zip,
       upper(trim(trim(street_number) || ' ' || trim(street_directional) || ' ' || trim(street_name))) AS addr_key
FROM lots
