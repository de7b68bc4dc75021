SELECT * EXCLUDE (delivery) FROM clean_rows WHERE delivery = 2
EXCEPT
SELECT * EXCLUDE (delivery) FROM clean_rows WHERE delivery = 1
