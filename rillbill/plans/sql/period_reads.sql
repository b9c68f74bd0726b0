SELECT * FROM meter_reads WHERE reading_year = 2024 AND reading_period = 7
