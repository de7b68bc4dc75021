SELECT DISTINCT * EXCLUDE (delivery) FROM clean_rows
