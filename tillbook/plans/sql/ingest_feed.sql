SELECT * EXCLUDE (delivery) FROM clean_rows WHERE delivery = 1
